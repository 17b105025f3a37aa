"""Jobs that compute daily totals from the transaction feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payflow import storage
from payflow.functions.time import UTC
from payflow.jobs.publish import publish_transactions
from payflow.jobs.sql import register_transactions
from payflow.reports.daily import totals_per_day
from payflow.schemas import DAILY_TOTAL, TRANSACTION, LONG, build_schema, require_schema
from payflow.sinks import Change, DayTable, FileSink, Fold, Sink
from payflow.sources.topics import Topic
from payflow.streaming.partition_clock import (
    PartitionClock,
    start_partition_aware_daily_totals,
)
from payflow.streaming.run import RunningJob, StreamRun

MERGED_DAILY_TOTAL = build_schema(DAILY_TOTAL, delivery_count=LONG)


def daily_json_table(folder: str) -> FileSink:
    """Return the sink table for the streaming jobs, with one JSON line per day."""
    return FileSink(folder, DAILY_TOTAL, "json")


def start_daily_totals(
    transactions: DataFrame, output: Sink, run: StreamRun, *, zone: str = UTC
) -> RunningJob:
    """Aggregate a typed transaction stream, appending each day once when ``run`` closes it."""
    return run.start(totals_per_day(transactions, run.clock, zone=zone), output)


def start_daily_insert(
    messages: DataFrame, output: Sink, run: StreamRun, *, zone: str = UTC
) -> RunningJob:
    """Insert daily totals from a stream of JSON transactions, skipping malformed messages."""
    return start_daily_totals(register_transactions(messages), output, run, zone=zone)


def start_daily_insert_by_partition(
    messages: DataFrame,
    folder: str,
    run: StreamRun,
    clock: PartitionClock = PartitionClock(),
    *,
    late: Sink | None = None,
) -> RunningJob:
    """Insert each day's totals into the JSON table once all non-idle partitions have passed it."""
    table = daily_json_table(folder)
    return start_partition_aware_daily_totals(
        messages, table, run, clock, late=late, columns=table.schema.names
    )


def publish_and_aggregate(
    outbox: DataFrame, topic: Topic, rejects: FileSink, output: Sink, run: StreamRun
) -> None:
    """Publish an outbox, then consume the topic and insert the totals for every day.

    The topic must be read from the earliest offset. Reruns are idempotent. A different outbox
    needs a new checkpoint, otherwise ``InputAfterEndError`` is raised.
    """
    spark = outbox.sparkSession
    publish_transactions(outbox, topic, rejects)
    run.finish(spark, lambda: start_daily_insert(topic.read_stream(spark), output, run))


def merged_daily_table(spark: SparkSession, path: str) -> DayTable:
    """Return the table maintained by ``merge_daily_totals``."""
    sums = {
        name: F.sum(name) for name in ("total_amount", "total_count", "delivery_count")
    }
    fold = Fold(["window_start", "window_end"], sums)
    return DayTable(
        spark, path, MERGED_DAILY_TOTAL, "window_date", F.to_date("window_start"), fold
    )


def merge_daily_totals(
    spark: SparkSession,
    delivery_path: str,
    table_path: str,
    delivery_name: str | None = None,
) -> bool:
    """Merge one Parquet delivery of transactions into the stored daily totals.

    Late rows update their own days; other date partitions are neither read nor written. A delivery
    is identified by its name, falling back to its path. Returns False and skips the delivery if it
    has already been merged.
    """
    table = merged_daily_table(spark, table_path)
    change = Change(delivery_name or storage.qualify_path(spark, delivery_path))
    if table.has_applied(change):
        return False
    transactions = require_schema(spark.read.parquet(delivery_path), TRANSACTION)
    totals = totals_per_day(transactions).withColumn("delivery_count", F.lit(1))
    with storage.materialized(totals, "days") as daily_totals:
        return table.merge(daily_totals, change)
