"""Commands for the transaction feed."""

from __future__ import annotations

import logging
from argparse import Namespace
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from payflow import storage
from payflow.cli import options
from payflow.cli.options import (
    EVENT_TIME_OPTIONS,
    OUTPUT,
    RUN_OPTIONS,
    TYPED,
    Option,
    command,
)
from payflow.codecs.transactions import decode_transactions
from payflow.functions.time import UTC
from payflow.jobs import daily as daily_jobs
from payflow.jobs import monitoring
from payflow.jobs.publish import (
    REJECTED_TRANSACTION,
    publish_transactions,
    write_sorted_archive,
)
from payflow.jobs.sql import register_transactions, json_table, start_select
from payflow.jobs.state import merge_transaction_states
from payflow.schemas import TRANSACTION, TRANSACTION_EVENT
from payflow.sinks import FileSink
from payflow.sources.generator import NUM_CUSTOMERS, generate_transactions
from payflow.streaming.changelog import COUNT_CHANGE, start_count_changelog
from payflow.streaming.deadlines import OVERDUE_ALERT, start_overdue_alerts
from payflow.streaming.first_rows import settlement_pairs
from payflow.streaming.partition_clock import LATE_TRANSACTION, PartitionClock
from payflow.streaming.run import StreamRun

_log = logging.getLogger(__name__)

_KAFKA_OPTIONS = options.kafka_options("earliest")
_SOURCE_OPTIONS = (
    options.topic_option("--source", "JSON transactions"),
    *_KAFKA_OPTIONS,
)
_PUBLISH_OPTIONS = (
    options.folder("--outbox", "Parquet files of transactions to send"),
    options.topic_option("--topic", "where they go"),
    options.folder("--rejects", "for rows that cannot be serialized"),
    *_KAFKA_OPTIONS,
)
_DAILY_OUTPUT_OPTION = options.folder("--output", "for the daily totals, as JSON lines")
_ZONE_OPTION = Option("--zone", "whose midnights bound the days", default=UTC)
_MERGE_OPTIONS = (
    options.folder("--delivery", "Parquet files of typed transactions"),
    Option(
        "--name", "by which the delivery is recognised again; by default its folder"
    ),
    options.folder("--table", "the table to merge into"),
)
_MONITORING_OPTIONS = (*_SOURCE_OPTIONS, TYPED, OUTPUT, *RUN_OPTIONS)


@command(
    options.folder("--outbox", "a new folder for the rows"),
    Option("--count", "number of transactions", type=int, default=150),
    Option("--customers", "number of customers", type=int, default=NUM_CUSTOMERS),
    Option("--seed", "the same seed gives the same transactions", type=int, default=0),
)
def generate(spark: SparkSession, given: Namespace) -> None:
    """Write an outbox of synthetic transactions, each with a Pending and a Settled row."""
    transactions = generate_transactions(
        spark, given.count, seed=given.seed, customers=given.customers
    )
    transactions.write.parquet(given.outbox)


@command(
    *_PUBLISH_OPTIONS,
    options.folder("--checkpoint", "records what went to Kafka", required=False),
)
def publish(spark: SparkSession, given: Namespace) -> None:
    """Publish an outbox to a topic as JSON, keyed by customer and ordered by creation time.

    Rerunning with the same input publishes only the rows that an interrupted run did not send.
    """
    if options.is_kafka(given.topic) and not given.checkpoint:
        raise options.UsageError("publishing to Kafka needs a --checkpoint")
    outbox = spark.read.parquet(given.outbox)
    topic = options.topic(given.topic, given)
    publish_transactions(outbox, topic, FileSink(given.rejects, REJECTED_TRANSACTION))


@command(
    *_SOURCE_OPTIONS,
    TYPED,
    _DAILY_OUTPUT_OPTION,
    _ZONE_OPTION,
    *RUN_OPTIONS,
    *EVENT_TIME_OPTIONS,
)
def daily(spark: SparkSession, given: Namespace) -> None:
    """Append each day's absolute total and count to a JSON table once its window closes."""
    sink = daily_jobs.daily_json_table(given.output)
    job = partial(
        daily_jobs.start_daily_totals,
        _read_transactions(spark, given),
        sink,
        zone=given.zone,
    )
    options.run_stream(spark, given, job)


@command(
    *_SOURCE_OPTIONS,
    _DAILY_OUTPUT_OPTION,
    options.LATE_OUTPUT,
    _ZONE_OPTION,
    Option(
        "--idle-timeout",
        "ignore a partition this silent",
        type=options.duration,
        default="5s",
    ),
    Option(
        "--partitions",
        "how many the topic has; days then close a batch sooner",
        type=int,
    ),
    Option(
        "--backlog-batches",
        "by which a partition may be read later, or with --partitions: unlimited",
        type=options.count_or_unlimited,
        default=1,
    ),
    *RUN_OPTIONS,
    options.FINISH,
)
def daily_by_partition(spark: SparkSession, given: Namespace) -> None:
    """Like daily, but close a day only once every active partition's watermark has passed it."""
    if given.backlog_batches is None and given.partitions is None:
        raise options.UsageError("--backlog-batches unlimited needs --partitions")
    job = partial(
        daily_jobs.start_daily_insert_by_partition,
        options.topic(given.source, given).read_stream(spark),
        given.output,
        clock=PartitionClock(
            given.zone, given.idle_timeout, given.backlog_batches, given.partitions
        ),
        late=options.late(given, LATE_TRANSACTION),
    )
    options.run_stream(spark, given, job)


@command(
    *_PUBLISH_OPTIONS,
    _DAILY_OUTPUT_OPTION,
    options.CHECKPOINT,
    options.STATE_PARTITIONS,
)
def publish_and_total(spark: SparkSession, given: Namespace) -> None:
    """Run end to end: publish an outbox, consume it as a stream and write all daily totals."""
    daily_jobs.publish_and_aggregate(
        spark.read.parquet(given.outbox),
        topic=options.topic(given.topic, given),
        rejects=FileSink(given.rejects, REJECTED_TRANSACTION),
        output=daily_jobs.daily_json_table(given.output),
        run=StreamRun(given.checkpoint, state_partitions=given.state_partitions),
    )


@command(*_MERGE_OPTIONS)
def daily_merge(spark: SparkSession, given: Namespace) -> None:
    """Merge one delivery into stored daily totals; late rows update the totals for their dates."""
    _log_merge_result(
        daily_jobs.merge_daily_totals(spark, given.delivery, given.table, given.name)
    )


@command(*_MERGE_OPTIONS, options.folder("--quarantine", "for rows without id"))
def state_merge(spark: SparkSession, given: Namespace) -> None:
    """Merge one delivery into the table of each transaction's current state."""
    delivery = spark.read.parquet(given.delivery)
    delivery_name = given.name or storage.qualify_path(spark, given.delivery)
    _log_merge_result(
        merge_transaction_states(delivery, delivery_name, given.table, given.quarantine)
    )


@command(
    options.folder("--transactions", "Parquet files of typed transactions"),
    options.folder("--output", "a new folder for the archive"),
)
def archive(spark: SparkSession, given: Namespace) -> None:
    """Archive transactions for replay, with sequence numbers ordered by creation time."""
    write_sorted_archive(spark.read.parquet(given.transactions), given.output)


@command(*_MONITORING_OPTIONS)
def count_changes(spark: SparkSession, given: Namespace) -> None:
    """Emit the inserts, retractions and updates of each customer's running row count."""
    sink = options.output(given, COUNT_CHANGE)
    job = partial(start_count_changelog, _read_transactions(spark, given), sink)
    options.run_stream(spark, given, job)


@command(*_MONITORING_OPTIONS, options.LATE_OUTPUT, *EVENT_TIME_OPTIONS)
def trailing_week(spark: SparkSession, given: Namespace) -> None:
    """Emit each settled transaction with its customer's rolling seven-day count and total."""
    sink = options.output(given, monitoring.TRAILING_WEEK_TOTAL)
    late_sink = options.late(given, monitoring.LATE_SETTLEMENT)
    job = partial(
        monitoring.start_trailing_week,
        _read_transactions(spark, given),
        sink,
        late=late_sink,
    )
    options.run_stream(spark, given, job)


@command(
    *_MONITORING_OPTIONS,
    options.LATE_OUTPUT,
    *EVENT_TIME_OPTIONS,
    Option(
        "--limit",
        "on the seven-day total",
        type=Decimal,
        default=monitoring.WEEKLY_LIMIT,
    ),
)
def limit_alerts(spark: SparkSession, given: Namespace) -> None:
    """Alert when a transaction takes its customer's seven-day total over a limit."""
    transactions = _read_transactions(spark, given)
    sink = options.output(given, monitoring.LIMIT_ALERT)
    late_sink = options.late(given, monitoring.LATE_SETTLEMENT)
    job = partial(
        monitoring.start_limit_alerts,
        transactions,
        sink,
        limit=given.limit,
        late=late_sink,
    )
    options.run_stream(spark, given, job)


@command(
    *_MONITORING_OPTIONS,
    Option("--patience", "for an outcome", type=options.duration, default="1h"),
)
def overdue_alerts(spark: SparkSession, given: Namespace) -> None:
    """Alert on Pending transactions that do not reach a final status before the timeout."""
    sink = options.output(given, OVERDUE_ALERT)
    job = partial(
        start_overdue_alerts,
        _read_transactions(spark, given),
        sink,
        patience=given.patience,
    )
    options.run_stream(spark, given, job)


@command(*_MONITORING_OPTIONS)
def pair_settlements(spark: SparkSession, given: Namespace) -> None:
    """Match each transaction's Pending and Settled rows, regardless of arrival order."""
    pairs = settlement_pairs(_read_transactions(spark, given))
    sink = options.output(given, pairs.schema)
    options.run_stream(spark, given, lambda run: run.start(pairs, sink, mode="update"))


@command(
    Option("statement", "a SELECT over the table transactions"),
    *_SOURCE_OPTIONS,
    OUTPUT,
    Option(
        "--columns",
        'make the output a JSON table declared like "id STRING, total BIGINT"',
    ),
    options.folder(
        "--too-early", "for rows before 1970, which no lateness covers", required=False
    ),
    Option(
        "--mode",
        "how a stream emits rows, or snapshot to query what the topic holds now",
        choices=("append", "update", "complete", "snapshot"),
        default="snapshot",
    ),
    options.folder(
        "--checkpoint", "saved progress, for all modes but snapshot", required=False
    ),
    options.STATE_PARTITIONS,
    options.TRIGGER_INTERVAL,
    *EVENT_TIME_OPTIONS,
)
def sql(spark: SparkSession, given: Namespace) -> None:
    """Run a batch or streaming SQL query on the transaction topic.

    The transactions table has the columns id, status, createdAt, settledAt, customerId, currency
    and amount. Streaming queries use createdAt as the event time.
    """
    source = options.topic(given.source, given)
    if given.columns and not given.output:
        raise options.UsageError("--columns needs an --output")
    table = json_table(given.output, given.columns) if given.columns else None
    if given.mode == "snapshot":
        register_transactions(source.read(spark), wire_names=True)
        write_result = table.write if table else partial(options.deliver, given=given)
        write_result(spark.sql(given.statement))
        return
    if not given.checkpoint:
        raise options.UsageError(f"--mode {given.mode} needs a --checkpoint")
    messages = source.read_stream(spark)
    register_transactions(messages, wire_names=True)
    job = partial(
        start_select,
        messages,
        given.statement,
        table or options.output(given, spark.sql(given.statement).schema),
        mode=given.mode,
        too_early=FileSink(given.too_early, TRANSACTION) if given.too_early else None,
        second_reading=source.for_another_query("too-early").read_stream(spark),
    )
    options.run_stream(spark, given, job)


def _read_transactions(spark: SparkSession, given: Namespace) -> DataFrame:
    return options.read_typed_stream(
        spark, given, TRANSACTION_EVENT, decode_transactions
    )


def _log_merge_result(merged: bool) -> None:
    _log.info(
        "the delivery is merged"
        if merged
        else "skipped: the delivery was merged before"
    )
