"""Plans that track payments and transactions from Pending to their final status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payflow import storage
from payflow.jobs import sql, state
from payflow.plans.replaying import (
    create_scratch_file_sink,
    create_scratch_batch_log,
    create_scratch_run,
    replay_updates,
)
from payflow.reports import lifecycle as reports
from payflow.schemas import TRANSACTION, TRANSACTION_EVENT
from payflow.sources.replay import Replay
from payflow.sources.tables import PAYMENT_EVENTS, TRANSACTION_EVENTS
from payflow.streaming.deadlines import OVERDUE_ALERT, start_overdue_alerts
from payflow.streaming.first_rows import first_settlements, settlement_pairs

_SELECT_SETTLED = f"""
    SELECT id, status, created_at, settled_at, customer_id, currency, amount
    FROM {sql.TRANSACTIONS}
    WHERE status = 'Settled'
"""


def settled_transactions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the transaction stream to settled rows using streaming SQL."""
    sql.register_view(TRANSACTION_EVENTS.read_stream(spark, data_dir), sql.TRANSACTIONS)
    run = create_scratch_run(spark, data_dir, TRANSACTION_EVENTS)
    sink = create_scratch_file_sink(spark, TRANSACTION)
    sql.start_sql(spark, _SELECT_SETTLED, sink, run).wait()
    return sink.read(spark)


def transaction_state_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed one batch at a time and return the current state of each transaction."""
    table_path = storage.make_scratch_path(spark, "states")
    quarantine_path = storage.make_scratch_path(spark, "quarantine")
    with Replay.in_order_of(TRANSACTION_EVENTS.read(spark, data_dir)) as replay:
        for batch_name in replay.names:
            batch_df = spark.read.schema(TRANSACTION_EVENT).parquet(
                replay.path(batch_name)
            )
            state.merge_transaction_states(
                batch_df, batch_name, table_path, quarantine_path
            )
    return state.state_table(spark, table_path).read()


def daily_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily counts and amounts of settled, failed and open transactions."""
    return reports.outcomes_per_day(TRANSACTION_EVENTS.read(spark, data_dir))


def settlement_delay_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact settlement delay percentiles and the count of delays over an hour, per day."""
    return reports.delay_percentiles_per_day(TRANSACTION_EVENTS.read(spark, data_dir))


def pending_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and amount of transactions known to be pending as of each hour."""
    return reports.exposure_per_hour(TRANSACTION_EVENTS.read(spark, data_dir))


def transaction_lifecycle_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the feed's data quality rules and return one row per transaction and violated rule."""
    return reports.audit(TRANSACTION_EVENTS.read(spark, data_dir))


def payment_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payment status transitions to identify retries, duplicates and out-of-order events."""
    return reports.status_transitions(PAYMENT_EVENTS.read(spark, data_dir))


def repeated_charge_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate charges: same customer and amount with a new ID within ten minutes."""
    return reports.repeated_charges(PAYMENT_EVENTS.read(spark, data_dir))


def payments_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate settled payments from an at-least-once stream."""
    return replay_updates(spark, data_dir, first_settlements, PAYMENT_EVENTS)


def settlement_pairs_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each transaction's Pending and Settled events, regardless of arrival order."""
    table = TRANSACTION_EVENTS.only("id", "status", "amount", "arrived_at")
    return replay_updates(spark, data_dir, settlement_pairs, table)


def overdue_pending_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each Pending transaction that receives no final status within an hour."""
    table = TRANSACTION_EVENTS.only("id", "status", "customer_id", "arrived_at")
    run = create_scratch_run(spark, data_dir, table)
    sink = create_scratch_batch_log(spark, OVERDUE_ALERT)
    with Replay.in_order_of(table.read(spark, data_dir)) as replay:
        run.play(
            replay, lambda stream: start_overdue_alerts(stream, sink, run), ends=False
        )
    return sink.read(spark)
