"""Batch and streaming plans for daily transaction totals."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession

from payflow import storage
from payflow.jobs import daily as jobs
from payflow.jobs import sql
from payflow.jobs.publish import REJECTED_TRANSACTION
from payflow.plans.replaying import (
    NO_LATENESS,
    create_scratch_file_sink,
    create_scratch_batch_log,
    create_scratch_run,
    run_windows_over_tables,
)
from payflow.reports import daily as reports
from payflow.schemas import DAILY_TOTAL, TRANSACTION
from payflow.sources.replay import Replay
from payflow.sources.tables import (
    TRANSACTION_EVENTS,
    TRANSACTION_MESSAGES,
    TRANSACTION_OUTBOX,
)
from payflow.sources.topics import FolderTopic
from payflow.streaming.partition_clock import (
    CLOSED_DAY,
    LATE_TRANSACTION,
    PartitionClock,
    start_partition_aware_daily_totals,
)

_MESSAGE_VALUES = TRANSACTION_MESSAGES.only("arrived_at", "msg_value")
_MESSAGE_VALUES_WITH_OFFSETS = TRANSACTION_MESSAGES.only(
    "partition_id", "msg_offset", "arrived_at", "msg_value"
)

_SELECT_HOURLY_TOTALS = f"""
    SELECT currency,
           timestampadd(SECOND, unix_seconds(window.start), TIMESTAMP_NTZ '1970-01-01 00:00:00')
               AS window_start,
           window_start + INTERVAL 1 HOUR AS window_end,
           sum(abs(amount)) AS total_amount,
           count(amount) AS total_count,
           max(settledAt) AS last_settled_at
    FROM {sql.TRANSACTIONS}
    WHERE status = 'Settled'
    GROUP BY currency, window(createdAt, '1 hour')
"""
_HOURLY_TOTAL_COLUMNS = """
    currency STRING, window_start TIMESTAMP_NTZ, window_end TIMESTAMP_NTZ,
    total_amount DECIMAL(38, 2), total_count BIGINT, last_settled_at TIMESTAMP_LTZ
"""
_SELECT_DAILY_TOTALS = f"""
    SELECT to_timestamp_ntz(date_from_unix_date(unix_seconds(day.start) div 86400)) AS window_start,
           window_start + INTERVAL 1 DAY AS window_end,
           sum(abs(amount)) AS total_amount,
           count(amount) AS total_count
    FROM (SELECT window(createdAt, '1 day') AS day, amount FROM {sql.TRANSACTIONS})
    GROUP BY day
"""


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum absolute amounts and count non-null amounts per UTC day."""
    return reports.totals_per_day(TRANSACTION_EVENTS.read(spark, data_dir))


def daily_totals_by_currency_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily totals by currency and status, with subtotals.

    This avoids mixing currencies, or the Pending and Settled rows of the same transaction.
    """
    return reports.totals_by_currency_and_status(
        TRANSACTION_EVENTS.read(spark, data_dir)
    )


def daily_totals_local_zone_stream(
    spark: SparkSession, data_dir: str, zone: str = "Europe/London"
) -> DataFrame:
    """Stream daily totals in a local time zone, accounting for DST transitions."""
    window_fn = functools.partial(reports.totals_per_day, zone=zone)
    return run_windows_over_tables(spark, data_dir, window_fn, TRANSACTION_EVENTS)


def daily_totals_sql_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming SQL over the transaction topic and return the closed daily windows.

    Only the latest day stays open. Pre-1970 rows are routed to a separate sink, then aggregated
    and unioned into the result.
    """
    messages_df = TRANSACTION_MESSAGES.read_stream(spark, data_dir)
    run = create_scratch_run(
        spark, data_dir, TRANSACTION_MESSAGES, lateness=NO_LATENESS
    )
    sink = create_scratch_file_sink(spark, DAILY_TOTAL)
    pre_epoch_sink = create_scratch_file_sink(spark, TRANSACTION, "early")
    sql.start_select(
        messages_df, _SELECT_DAILY_TOTALS, sink, run, too_early=pre_epoch_sink
    ).wait()
    return sink.read(spark).unionByName(
        reports.totals_per_day(pre_epoch_sink.read(spark))
    )


def transactions_sql_insert_job(
    spark: SparkSession,
    data_dir: str,
    statement: str = _SELECT_HOURLY_TOTALS,
    columns: str = _HOURLY_TOTAL_COLUMNS,
) -> DataFrame:
    """Populate a JSON table from a SELECT over the full transaction topic, with one restart."""
    run = create_scratch_run(spark, data_dir, TRANSACTION_MESSAGES)
    sink = sql.json_table(storage.make_scratch_path(spark, "inserted"), columns)
    with Replay.in_order_of(
        _MESSAGE_VALUES.read(spark, data_dir), deliveries=2
    ) as replay:
        run.play(
            replay,
            lambda stream: sql.start_select(stream, statement, sink, run),
            ends=True,
        )
    return sink.read(spark)


def transactions_daily_slowest_partition_job(
    spark: SparkSession,
    data_dir: str,
    clock: PartitionClock = PartitionClock("Europe/London"),
) -> DataFrame:
    """Write daily JSON totals, closing each local day based on the slowest active partition."""
    run = create_scratch_run(spark, data_dir, TRANSACTION_MESSAGES)
    output_dir = storage.make_scratch_path(spark, "daily")
    late_sink = create_scratch_batch_log(spark, LATE_TRANSACTION)
    job = functools.partial(
        jobs.start_daily_insert_by_partition,
        folder=output_dir,
        run=run,
        clock=clock,
        late=late_sink,
    )
    with Replay.in_order_of(
        _MESSAGE_VALUES_WITH_OFFSETS.read(spark, data_dir)
    ) as replay:
        run.play(replay, job, ends=True)
    return jobs.daily_json_table(output_dir).read(spark)


def daily_totals_idle_partitions_stream(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Stream daily totals, closing each day based on the slowest active partition.

    A partition is considered idle after five seconds without messages.
    """
    run = create_scratch_run(spark, data_dir, TRANSACTION_MESSAGES)
    sink = create_scratch_batch_log(spark, CLOSED_DAY)
    with Replay.in_order_of(
        _MESSAGE_VALUES_WITH_OFFSETS.read(spark, data_dir)
    ) as replay:
        run.play(
            replay,
            lambda stream: start_partition_aware_daily_totals(stream, sink, run),
            ends=True,
        )
    return sink.read(spark).select(*DAILY_TOTAL.names)


def transactions_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job on the transaction topic with one restart and return its JSON output."""
    run = create_scratch_run(spark, data_dir, TRANSACTION_MESSAGES)
    sink = jobs.daily_json_table(storage.make_scratch_path(spark, "daily"))
    with Replay.in_order_of(
        _MESSAGE_VALUES.read(spark, data_dir), deliveries=2
    ) as replay:
        run.play(
            replay, lambda stream: jobs.start_daily_insert(stream, sink, run), ends=True
        )
    return sink.read(spark)


def transactions_daily_restart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closed daily windows of an unbounded stream, dropping late rows.

    The job restarts between weekly batches.
    """
    run = create_scratch_run(spark, data_dir, TRANSACTION_EVENTS, lateness=NO_LATENESS)
    sink = jobs.daily_json_table(storage.make_scratch_path(spark, "daily"))
    table = TRANSACTION_EVENTS.only("created_at", "amount", "arrived_at")
    with Replay.weekly(table.read(spark, data_dir)) as replay:
        run.play(
            replay,
            lambda stream: jobs.start_daily_totals(stream, sink, run),
            ends=False,
        )
    return sink.read(spark)


def transactions_publish_to_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run end to end: publish the outbox as JSON, consume the topic and write daily totals."""
    sink = jobs.daily_json_table(storage.make_scratch_path(spark, "daily"))
    jobs.publish_and_aggregate(
        TRANSACTION_OUTBOX.read(spark, data_dir),
        topic=FolderTopic(storage.make_scratch_path(spark, "topic")),
        rejects=create_scratch_file_sink(spark, REJECTED_TRANSACTION, "rejects"),
        output=sink,
        run=create_scratch_run(spark, data_dir, TRANSACTION_OUTBOX),
    )
    return sink.read(spark)


def transactions_daily_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge weekly batches into the daily totals table, updating earlier days with late rows."""
    table_path = storage.make_scratch_path(spark, "daily")
    with Replay.weekly(TRANSACTION_EVENTS.read(spark, data_dir)) as replay:
        for batch_name in replay.names:
            jobs.merge_daily_totals(
                spark, replay.path(batch_name), table_path, batch_name
            )
    return jobs.merged_daily_table(spark, table_path).read()
