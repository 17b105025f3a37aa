"""Plans that compute per-customer metrics from the transaction feed."""

from __future__ import annotations

import functools
from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from payflow.codecs.transactions import decode_transactions
from payflow.jobs import monitoring, sql
from payflow.plans.replaying import (
    NO_LATENESS,
    create_scratch_batch_log,
    create_scratch_run,
    run_windows_over_tables,
)
from payflow.reports import customers as reports
from payflow.schemas import CUSTOMER_COUNT
from payflow.sinks import Sink
from payflow.sources.replay import Replay
from payflow.sources.tables import (
    PAYMENT_EVENTS,
    TRANSACTION_EVENTS,
    TRANSACTION_MESSAGES,
)
from payflow.streaming.changelog import COUNT_CHANGE, start_count_changelog
from payflow.streaming.run import RunningJob, StreamRun

_ARRIVALS = TRANSACTION_EVENTS.only("customer_id", "arrived_at")


def customer_id_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-null transaction IDs per customer, reading from a registered view."""
    sql.register_view(TRANSACTION_EVENTS.read(spark, data_dir), sql.TRANSACTIONS)
    return reports.counts_by_customer(spark.table(sql.TRANSACTIONS), of="id")


def customer_row_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's latest running row count, preserving state across restarts."""
    run = create_scratch_run(spark, data_dir, TRANSACTION_EVENTS)
    sink = create_scratch_batch_log(spark, CUSTOMER_COUNT)
    with Replay.in_order_of(_ARRIVALS.read(spark, data_dir)) as replay:
        run.play(
            replay,
            lambda stream: monitoring.start_running_counts(stream, sink, run),
            ends=False,
        )
    return sink.latest(spark, ["customer_id"])


def customer_count_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running count as insert, retract and update rows for changelog consumers."""
    return reports.count_changelog(TRANSACTION_EVENTS.read(spark, data_dir))


def customer_count_changelog_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running count changelog from a stream replayed in weekly batches."""
    run = create_scratch_run(spark, data_dir, TRANSACTION_EVENTS)
    sink = create_scratch_batch_log(spark, COUNT_CHANGE)
    with Replay.weekly(_ARRIVALS.read(spark, data_dir)) as replay:
        run.play(
            replay, lambda stream: start_count_changelog(stream, sink, run), ends=False
        )
    return sink.read(spark)


def trailing_week_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each settled transaction with its customer's trailing seven-day count and total."""
    return reports.trailing_week(TRANSACTION_EVENTS.read(spark, data_dir))


def trailing_week_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream trailing seven-day totals, emitting each exactly once across restarts."""
    job = monitoring.start_trailing_week
    schema = monitoring.TRAILING_WEEK_TOTAL
    return _replay_in_creation_order(spark, data_dir, job, schema, "id")


def trailing_week_totals_late_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing totals from the JSON topic, replayed in weekly batches.

    Late rows are routed to a separate sink.
    """
    run = create_scratch_run(
        spark, data_dir, TRANSACTION_MESSAGES, lateness=NO_LATENESS
    )
    sink = create_scratch_batch_log(spark, monitoring.TRAILING_WEEK_TOTAL)
    late_sink = create_scratch_batch_log(spark, monitoring.LATE_SETTLEMENT)
    job = functools.partial(
        monitoring.start_trailing_week, late=late_sink, waits_for_ties=False
    )
    messages_df = TRANSACTION_MESSAGES.only("arrived_at", "msg_value").read(
        spark, data_dir
    )
    with Replay.weekly(messages_df) as replay:
        run.play(
            replay,
            lambda stream: job(decode_transactions(stream), sink, run),
            ends=True,
        )
    return sink.read(spark)


def trailing_week_alerts_stream(
    spark: SparkSession, data_dir: str, limit: Decimal = monitoring.WEEKLY_LIMIT
) -> DataFrame:
    """Emit an alert each time a customer's trailing seven-day total rises above ``limit``."""
    job = functools.partial(monitoring.start_limit_alerts, limit=limit)
    return _replay_in_creation_order(spark, data_dir, job, monitoring.LIMIT_ALERT)


def customer_week_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return end-of-day snapshots of each active customer's seven-day count and total."""
    return reports.week_snapshots(TRANSACTION_EVENTS.read(spark, data_dir))


def customer_daily_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily charges, refunds and the running net total per customer and currency."""
    return reports.daily_statement(TRANSACTION_EVENTS.read(spark, data_dir))


def customer_day_both_feeds_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily settled activity per customer from the payment and transaction streams."""
    tables = (PAYMENT_EVENTS, TRANSACTION_EVENTS)
    return run_windows_over_tables(
        spark, data_dir, reports.activity_in_both_feeds, *tables
    )


def customer_amount_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's typical transaction amount, excluding outliers, for alerting."""
    return reports.amount_baselines(TRANSACTION_EVENTS.read(spark, data_dir))


def _replay_in_creation_order(
    spark: SparkSession,
    data_dir: str,
    job: Callable[[DataFrame, Sink, StreamRun], RunningJob],
    schema: StructType,
    *also: str,
) -> DataFrame:
    table = TRANSACTION_EVENTS.only(
        "customer_id", "status", "created_at", "amount", *also
    )
    run = create_scratch_run(spark, data_dir, TRANSACTION_EVENTS, lateness=NO_LATENESS)
    sink = create_scratch_batch_log(spark, schema)
    with Replay.in_order_of(table.read(spark, data_dir), "created_at") as replay:
        run.play(replay, lambda stream: job(stream, sink, run), ends=True)
    return sink.read(spark)
