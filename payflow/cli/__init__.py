"""Command-line interface with one command per job. ``python -m payflow --help`` lists them."""
