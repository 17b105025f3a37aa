"""Batch and streaming plans for settled payment volume per customer and window."""

from __future__ import annotations

import functools
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payflow import storage
from payflow.codecs.payments import decode_payments, invalid_payments
from payflow.codecs.volumes import VOLUME_JSON
from payflow.functions.time import DAY, HOUR, SECOND, TEN_MINUTES
from payflow.jobs import volume as jobs
from payflow.jobs.recovery import recover_payments
from payflow.operators.windows import window_aggregate
from payflow.plans.messages.queries import HARMLESS_FIELDS
from payflow.plans.replaying import (
    NO_LATENESS,
    create_scratch_file_sink,
    create_scratch_batch_log,
    create_scratch_run,
    replay_windows,
    run_windows_over_tables,
)
from payflow.reports import volume as reports
from payflow.schemas import EXACT_DIGITS, PAYMENT_EVENT, RECORD, VOLUME_WINDOW
from payflow.sources.replay import Replay
from payflow.sources.tables import ACTIVITY_EVENTS, PAYMENT_EVENTS, PAYMENT_MESSAGES
from payflow.sources.topics import FolderTopic

_PAYMENTS_WITHOUT_IDS = PAYMENT_EVENTS.only(
    "customer_id", "amount", "status", "settled_at", "arrived_at"
)


def payments_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum and count settled payments per customer and ten-minute window."""
    return reports.customer_volume(PAYMENT_EVENTS.read(spark, data_dir))


def payment_window_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each customer window: distinct payments, median/max amount and first/last ID."""
    return reports.window_details(PAYMENT_EVENTS.read(spark, data_dir))


def volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up customer volume by hour, day and week, with each period's peak ten-minute window."""
    return reports.rollup(payments_volume(spark, data_dir))


def volume_spikes(
    spark: SparkSession, data_dir: str, factor: int = 5, min_history_windows: int = 5
) -> DataFrame:
    """Find windows above ``factor`` times the customer's mean window volume in the prior week."""
    volume_df = payments_volume(spark, data_dir)
    return reports.detect_spikes(
        volume_df, factor=factor, min_history_windows=min_history_windows
    )


def top_customers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten customers by settled volume, along with the daily total."""
    return reports.top_customers(PAYMENT_EVENTS.read(spark, data_dir))


def tumbling_aggregate_any_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly activity by event type, using the window operator on a non-payment table."""
    value = F.col("value")
    finite_value = F.when(F.abs(value) < float("inf"), value)
    return window_aggregate(
        ACTIVITY_EVENTS.read(spark, data_dir),
        keys=["event_type"],
        time="ts",
        size=HOUR,
        aggregates={
            "row_count": F.count("*"),
            "value_count": F.count(finite_value),
            "total_abs_value": F.sum(F.abs(finite_value)),
            "max_value": F.max(finite_value),
        },
    )


def payments_volume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the volume job on the payment topic with one restart and return its JSON records."""
    return _run_volume_job(spark, data_dir)


def payments_volume_unrounded_job(
    spark: SparkSession, data_dir: str, scale: int = EXACT_DIGITS
) -> DataFrame:
    """Return the volume job's records with sub-cent amounts summed without rounding."""
    records_df = VOLUME_JSON.decode(_run_volume_job(spark, data_dir, scale))
    return records_df.select(*reports.VOLUME_KEY, "msg_value")


def payments_repair_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay repaired payments twice and return the volume table, including recovered volume."""
    table_path = storage.make_scratch_path(spark, "volumes")
    quarantine_sink = create_scratch_file_sink(
        spark, jobs.QUARANTINED_MESSAGE, "quarantine"
    )
    messages_df = PAYMENT_MESSAGES.read_stream(spark, data_dir)
    run = create_scratch_run(spark, data_dir, PAYMENT_MESSAGES)
    upsert_job = jobs.start_volume_upserts(
        decode_payments(messages_df), table_path, run
    )
    upsert_job.and_start(
        lambda: run.start(invalid_payments(messages_df), quarantine_sink, name="bad")
    ).wait()

    replay_topic = FolderTopic(storage.make_scratch_path(spark, "topic"))
    replay_run = create_scratch_run(spark, data_dir, PAYMENT_MESSAGES)
    for _ in range(2):
        recover_payments(
            quarantine_sink.read(spark),
            replay_topic,
            table_path,
            replay_run,
            HARMLESS_FIELDS,
        )
    return jobs.live_volume_table(spark, table_path).read().drop("last_arrived_at")


def payments_volume_restart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closed volume windows of an unbounded stream, dropping late rows.

    The job restarts between weekly batches.
    """
    run = create_scratch_run(spark, data_dir, PAYMENT_EVENTS, lateness=NO_LATENESS)
    sink = create_scratch_file_sink(spark, VOLUME_WINDOW)
    with Replay.weekly(_PAYMENTS_WITHOUT_IDS.read(spark, data_dir)) as replay:
        run.play(
            replay,
            lambda stream: jobs.start_closed_volumes(stream, sink, run),
            ends=False,
        )
    return sink.read(spark)


def payments_volume_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a volume table with streaming upserts, so late payments update their windows."""
    run = create_scratch_run(spark, data_dir, PAYMENT_EVENTS)
    table_path = storage.make_scratch_path(spark, "volumes")
    with Replay.in_order_of(_PAYMENTS_WITHOUT_IDS.read(spark, data_dir)) as replay:
        run.play(
            replay,
            lambda stream: jobs.start_volume_upserts(stream, table_path, run),
            ends=False,
        )
    return (
        jobs.live_volume_table(spark, table_path)
        .read()
        .select(*jobs.LIVE_VOLUME_WINDOW.names)
    )


def payments_volume_record_time_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume by broker record timestamp, for feeds with unreliable settlement times."""
    run = create_scratch_run(spark, data_dir, PAYMENT_MESSAGES)
    sink = create_scratch_batch_log(spark, jobs.LIVE_VOLUME_WINDOW)
    messages_df = PAYMENT_MESSAGES.read_stream(spark, data_dir)
    jobs.start_provisional_volumes(messages_df, sink, run, time="arrived_at").wait()
    return sink.latest(spark, reports.VOLUME_KEY).select(*VOLUME_WINDOW.names)


def payments_volume_early_updates_stream(
    spark: SparkSession, data_dir: str, lateness: timedelta | None = DAY
) -> DataFrame:
    """Return every provisional window total that a live dashboard would receive.

    The job runs on a processing-time trigger as batches arrive. A window stays open for
    ``lateness`` in event time, and its row with the highest ``revision`` is the current one. Later
    payments are routed to a separate sink and appended as one row per window, with a null
    ``revision`` and ``is_late`` set. Add that row to the current one to get the final totals.
    """
    run = create_scratch_run(
        spark, data_dir, PAYMENT_MESSAGES, lateness=lateness, every=SECOND
    )
    sink = create_scratch_batch_log(spark, jobs.LIVE_VOLUME_WINDOW)
    late_sink = create_scratch_batch_log(spark, PAYMENT_EVENT)
    messages_df = PAYMENT_MESSAGES.only("arrived_at", "msg_value").read(spark, data_dir)
    with (
        Replay.in_order_of(messages_df) as replay,
        jobs.start_provisional_volumes(
            replay.stream(), sink, run, late=late_sink
        ) as job,
    ):
        for _ in replay.releases():
            job.catch_up()
    updates_df = sink.revisions(spark).withColumnRenamed("batch_id", "revision")
    combined_df = updates_df.unionByName(
        reports.live_volume(late_sink.read(spark)), allowMissingColumns=True
    )
    return combined_df.withColumn("is_late", F.isnull("revision"))


def payments_volume_deduplicated_stream(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Stream ten-minute customer volumes, deduplicating redelivered payments."""
    window_fn = functools.partial(reports.customer_volume, ignore_resends=True)
    return replay_windows(spark, data_dir, window_fn, PAYMENT_EVENTS)


def payments_volume_sliding_stream(
    spark: SparkSession,
    data_dir: str,
    size: timedelta = HOUR,
    step: timedelta = TEN_MINUTES,
) -> DataFrame:
    """Stream settled volume per customer over sliding windows.

    By default, windows are one hour long and slide every ten minutes.
    """
    window_fn = functools.partial(reports.customer_volume, size=size, step=step)
    return run_windows_over_tables(spark, data_dir, window_fn, PAYMENT_EVENTS)


def payment_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's settled payments with a ten-minute inactivity gap."""
    return replay_windows(
        spark, data_dir, reports.payment_sessions, _PAYMENTS_WITHOUT_IDS
    )


def _run_volume_job(
    spark: SparkSession, data_dir: str, scale: int | None = None
) -> DataFrame:
    run = create_scratch_run(spark, data_dir, PAYMENT_MESSAGES)
    output_topic = FolderTopic(storage.make_scratch_path(spark, "topic"))
    quarantine_sink = create_scratch_file_sink(
        spark, jobs.QUARANTINED_MESSAGE, "quarantine"
    )
    job = functools.partial(
        jobs.start_volume_records,
        output=output_topic,
        quarantine=quarantine_sink,
        run=run,
        scale=scale,
    )
    with Replay.in_order_of(
        PAYMENT_MESSAGES.read(spark, data_dir), deliveries=2
    ) as replay:
        run.play(replay, job, ends=True)
    return output_topic.read(spark).select(*RECORD.names)
