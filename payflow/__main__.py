"""CLI entry point for ``python -m payflow`` and ``spark-submit``."""

from payflow.cli.main import main

if __name__ == "__main__":
    main()
