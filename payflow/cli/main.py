"""Parse command-line arguments and run the selected command in a Spark session."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Sequence

import payflow
from payflow import storage
from payflow.cli import general, models, payments, transactions
from payflow.cli.options import Command, UsageError
from payflow.session import build_session


def build_parser() -> ArgumentParser:
    """Build a parser with a subcommand for every ``Command`` in the command modules."""
    parser = ArgumentParser(prog="payflow", description=payflow.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for module in (payments, transactions, models, general):
        for command in (
            member for member in vars(module).values() if isinstance(member, Command)
        ):
            description = inspect.getdoc(command.run)
            subparser = subparsers.add_parser(
                command.name,
                help=description.partition("\n")[0],
                description=description,
                formatter_class=RawDescriptionHelpFormatter,
            )
            for option in command.options:
                subparser.add_argument(option.flag, **option.settings)
            subparser.set_defaults(command=command, refuse=subparser.error)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and clean up its scratch tables."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(payflow.__name__).setLevel(logging.INFO)
    spark = build_session(f"payflow {args.command.name}")
    try:
        with storage.scratch_space(spark):
            args.command.run(spark, args)
    except UsageError as error:
        args.refuse(str(error))
