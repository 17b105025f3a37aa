"""Commands that are not specific to a feed."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession

from payflow.cli import options
from payflow.cli.options import OUTPUT, Option, command
from payflow.jobs.daily import merged_daily_table
from payflow.jobs.state import state_table
from payflow.jobs.volume import live_volume_table, volume_table
from payflow.plans.catalog import all_plans
from payflow.streaming import steps
from payflow.streaming.run import StreamRun

_TABLES_BY_COMMAND = {
    "volume-backfill": volume_table,
    "volume-upsert": live_volume_table,
    "daily-merge": merged_daily_table,
    "state-merge": state_table,
}
_TABLE_OPTIONS = (
    Option(
        "written_by",
        "the command that maintains the table",
        choices=list(_TABLES_BY_COMMAND),
    ),
    options.folder("--table", "the table"),
)


@command(
    Option("name", "one of %(choices)s", choices=sorted(all_plans()), metavar="NAME"),
    options.folder("--data", "holds the stored feeds, each as <table>.parquet"),
    OUTPUT,
)
def plan(spark: SparkSession, given: Namespace) -> None:
    """Run a predefined report, model or replay over the stored feeds."""
    options.deliver(all_plans()[given.name](spark, given.data), given)


@command(*_TABLE_OPTIONS, OUTPUT)
def export(spark: SparkSession, given: Namespace) -> None:
    """Print or export the current rows of a maintained table."""
    options.deliver(
        _TABLES_BY_COMMAND[given.written_by](spark, given.table).read(), given
    )


@command(*_TABLE_OPTIONS)
def superseded(spark: SparkSession, given: Namespace) -> None:
    """List the superseded directories of a maintained table.

    Nothing is deleted. A retention job can delete them while no job is writing to the table.
    """
    for path in _TABLES_BY_COMMAND[given.written_by](
        spark, given.table
    ).superseded_folders():
        print(path)


@command(options.CHECKPOINT)
def superseded_state(spark: SparkSession, given: Namespace) -> None:
    """List obsolete cross-batch state left by previous runs of a streaming job.

    Nothing is deleted. A retention job can delete it while the streaming job is stopped.
    """
    for path in steps.list_superseded_state(
        spark, StreamRun(given.checkpoint).step_folder
    ):
        print(path)


@command(options.CHECKPOINT)
def end_input(spark: SparkSession, given: Namespace) -> None:
    """Signal end of input to a streaming job so that it flushes all pending results.

    This is irreversible: the job fails if it reads any further rows.
    """
    StreamRun(given.checkpoint).end_input(spark)
