"""Commands for the payment feed."""

from __future__ import annotations

from argparse import Namespace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from payflow.cli import options
from payflow.cli.options import (
    EVENT_TIME_OPTIONS,
    OUTPUT,
    RUN_OPTIONS,
    TYPED,
    Option,
    command,
)
from payflow.codecs.payments import decode_payments
from payflow.jobs import recovery
from payflow.jobs import volume as jobs
from payflow.schemas import PAYMENT_EVENT, VOLUME_WINDOW
from payflow.sinks import FileSink
from payflow.sources.topics import Topic
from payflow.streaming.first_rows import first_settlements
from payflow.streaming.run import StreamRun

_SOURCE_OPTIONS = (
    options.topic_option("--source", "JSON payments"),
    *options.kafka_options("latest"),
)
_TIME_OPTION = Option(
    "--time",
    "event time: the settlement time, or the broker's record timestamp",
    choices=("settled_at", "arrived_at"),
    default="settled_at",
)
_TABLE_OPTION = options.folder("--table", "the volume table")
_REPAIR_OPTIONS = (
    options.folder("--quarantine", "the volume command's quarantine"),
    options.topic_option("--sink", "where the mended messages go"),
    Option(
        "--ignore-fields", "extra fields that may be dropped", nargs="+", default=()
    ),
    options.CHECKPOINT,
    *options.kafka_options("earliest"),
)


@command(
    *_SOURCE_OPTIONS,
    options.topic_option("--sink", "where the volume records go"),
    options.folder(
        "--quarantine", "without it an invalid message stops the job", required=False
    ),
    _TIME_OPTION,
    Option(
        "--key",
        "the records' key",
        choices=("msg_value", "customer_id"),
        default="msg_value",
    ),
    Option(
        "--scale",
        "sum up to this many decimals exactly, without rounding to cents",
        type=int,
    ),
    *RUN_OPTIONS,
    *EVENT_TIME_OPTIONS,
)
def volume(spark: SparkSession, given: Namespace) -> None:
    """Publish each customer's settled total and count per ten-minute window as JSON records."""
    source = options.topic(given.source, given)
    job = partial(
        jobs.start_volume_records,
        source.read_stream(spark),
        options.topic(given.sink, given),
        (
            FileSink(given.quarantine, jobs.QUARANTINED_MESSAGE)
            if given.quarantine
            else None
        ),
        time=given.time,
        key=given.key,
        scale=given.scale,
        second_reading=source.for_another_query("quarantine").read_stream(spark),
    )
    options.run_stream(spark, given, job)


@command(
    *_SOURCE_OPTIONS,
    TYPED,
    OUTPUT,
    Option("--size", "length of a window", type=options.duration, default="10m"),
    Option("--step", "let windows slide by this much", type=options.duration),
    Option("--ignore-resends", "count a resent payment once", action="store_true"),
    *RUN_OPTIONS,
    *EVENT_TIME_OPTIONS,
)
def volume_windows(spark: SparkSession, given: Namespace) -> None:
    """Append each customer's tumbling or sliding volume windows as typed rows once they close."""
    job = partial(
        jobs.start_closed_volumes,
        _read_payments(spark, given),
        options.output(given, VOLUME_WINDOW),
        size=given.size,
        step=given.step,
        ignore_resends=given.ignore_resends,
    )
    options.run_stream(spark, given, job)


@command(
    *_SOURCE_OPTIONS,
    OUTPUT,
    options.LATE_OUTPUT,
    _TIME_OPTION,
    *RUN_OPTIONS,
    options.LATENESS,
)
def volume_live(spark: SparkSession, given: Namespace) -> None:
    """Publish provisional totals of open windows for use in a dashboard."""
    messages = options.topic(given.source, given).read_stream(spark)
    sink = options.output(given, jobs.LIVE_VOLUME_WINDOW)
    late_sink = options.late(given, PAYMENT_EVENT)
    job = partial(
        jobs.start_provisional_volumes, messages, sink, time=given.time, late=late_sink
    )
    options.run_stream(spark, given, job)


@command(*_SOURCE_OPTIONS, TYPED, _TABLE_OPTION, *RUN_OPTIONS)
def volume_upsert(spark: SparkSession, given: Namespace) -> None:
    """Upsert window totals into a volume table, including open windows and late payments."""
    job = partial(jobs.start_volume_upserts, _read_payments(spark, given), given.table)
    options.run_stream(spark, given, job)


@command(
    options.folder("--archive", "JSON-lines files of payments"),
    _TABLE_OPTION,
    options.folder("--quarantine", "for invalid lines and the names of their files"),
    Option(
        "--days",
        "replace only these UTC dates",
        nargs=2,
        type=date.fromisoformat,
        metavar=("FIRST", "LAST"),
    ),
)
def volume_backfill(spark: SparkSession, given: Namespace) -> None:
    """Backfill a volume table by recomputing the dates covered by an archive."""
    quarantine = FileSink(given.quarantine, jobs.QUARANTINED_LINE)
    jobs.backfill_volumes(spark, given.archive, given.table, quarantine, given.days)


@command(*_SOURCE_OPTIONS, TYPED, OUTPUT, *RUN_OPTIONS)
def deduplicate(spark: SparkSession, given: Namespace) -> None:
    """Deduplicate settled payments from an at-least-once feed."""
    deduped_df = first_settlements(_read_payments(spark, given))
    sink = options.output(given, deduped_df.schema)
    options.run_stream(
        spark, given, lambda run: run.start(deduped_df, sink, mode="update")
    )


@command(*_REPAIR_OPTIONS)
def repair(spark: SparkSession, given: Namespace) -> None:
    """Repair quarantined messages that have an unambiguous fix, and republish each once.

    Windows that have already closed need a backfill to include them; see also recover.
    """
    ledger_path = recovery.get_ledger_path(StreamRun(given.checkpoint))
    recovery.resend_repaired(
        *_open_quarantine_and_sink(spark, given), ledger_path, given.ignore_fields
    )


@command(*_REPAIR_OPTIONS, _TABLE_OPTION)
def recover(spark: SparkSession, given: Namespace) -> None:
    """Like repair, to a topic of its own, which is then folded into a volume-upsert table."""
    quarantined_df, topic = _open_quarantine_and_sink(spark, given)
    run = StreamRun(given.checkpoint)
    recovery.recover_payments(
        quarantined_df, topic, given.table, run, given.ignore_fields
    )


def _open_quarantine_and_sink(
    spark: SparkSession, given: Namespace
) -> tuple[DataFrame, Topic]:
    quarantined_df = FileSink(given.quarantine, jobs.QUARANTINED_MESSAGE).read(spark)
    return quarantined_df, options.topic(given.sink, given)


def _read_payments(spark: SparkSession, given: Namespace) -> DataFrame:
    return options.read_typed_stream(spark, given, PAYMENT_EVENT, decode_payments)
