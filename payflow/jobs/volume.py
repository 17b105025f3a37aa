"""Jobs that aggregate settled payment volume per customer and ten-minute window."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from payflow import storage
from payflow.codecs.payments import decode_payments, inspect_payments, invalid_payments
from payflow.codecs.volumes import decode_volumes, encode_volumes
from payflow.functions.money import sum_exact
from payflow.functions.status import is_settled
from payflow.functions.time import TEN_MINUTES, utc_date
from payflow.reports.volume import (
    VOLUME_KEY,
    customer_volume,
    deduplicated_daily_volume,
    live_volume,
)
from payflow.schemas import (
    TIMESTAMP,
    MESSAGE,
    MONEY,
    PAYMENT_EVENT,
    TEXT,
    VOLUME_WINDOW,
    LONG,
    build_schema,
)
from payflow.sinks import CallbackSink, Change, DayTable, FileSink, Fold, Sink
from payflow.streaming.provisional import ProvisionalVolumeStep, live_volume_fold
from payflow.streaming.run import RunningJob, StreamRun

QUARANTINED_MESSAGE = build_schema(MESSAGE, reason=TEXT)
QUARANTINED_LINE = build_schema(file_name=TEXT, reason=TEXT, msg_value=TEXT)
LIVE_VOLUME_WINDOW = build_schema(VOLUME_WINDOW, last_arrived_at=TIMESTAMP)
STORED_VOLUME_WINDOW = build_schema(
    LIVE_VOLUME_WINDOW, replayed_amount=MONEY, replayed_count=LONG
)


def start_volume_records(
    messages: DataFrame,
    output: Sink,
    quarantine: Sink | None,
    run: StreamRun,
    *,
    time: str = "settled_at",
    key: str = "msg_value",
    scale: int | None = None,
    second_reading: DataFrame | None = None,
) -> RunningJob:
    """Aggregate a stream of JSON payments into one JSON record per customer and closed window.

    Invalid messages are written to ``quarantine`` with the rejection reason. Without a quarantine
    sink, the job fails on an invalid message and reports it, so none is silently dropped.

    Args:
        time: Timestamp column to window by. Use ``arrived_at`` for the broker's record timestamp.
        scale: Sum amounts with up to this many decimal places exactly, instead of rounding each to
            cents. Each total is then written with the largest scale among its amounts.
        second_reading: A separate stream of the same messages for the quarantine query, if it
            needs its own consumer group.
    """
    payments = decode_payments(
        messages, stop_at_invalid=quarantine is None, scale=scale
    )
    exact_aggs = (
        {}
        if scale is None
        else {"total_amount": sum_exact("amount", "decimals", scale)}
    )
    volume_df = customer_volume(payments, run.clock, time=time, also=exact_aggs)
    job = run.start(encode_volumes(volume_df, key), output)
    if quarantine is None:
        return job
    invalid_df = invalid_payments(
        messages if second_reading is None else second_reading, scale
    )
    return job.and_start(lambda: run.start(invalid_df, quarantine, name="quarantine"))


def start_closed_volumes(
    payments: DataFrame,
    output: Sink,
    run: StreamRun,
    *,
    size: timedelta = TEN_MINUTES,
    step: timedelta | None = None,
    ignore_resends: bool = False,
) -> RunningJob:
    """Aggregate a typed payment stream and append each window once, when ``run`` closes it."""
    volume_df = customer_volume(
        payments, run.clock, size=size, step=step, ignore_resends=ignore_resends
    )
    return run.start(volume_df, output)


def start_provisional_volumes(
    messages: DataFrame,
    output: Sink,
    run: StreamRun,
    *,
    time: str = "settled_at",
    late: Sink | None = None,
) -> RunningJob:
    """Publish updated totals for the open windows changed by each micro-batch of JSON payments.

    A window accepts updates until ``run.lateness`` after its end, when its state is evicted.
    Settled payments that arrive later are written to ``late`` as typed rows. If no lateness is set,
    windows accept updates indefinitely. Consumers keep the latest row per customer and window.
    """
    payments = decode_payments(messages).select(*PAYMENT_EVENT.names)
    if run.lateness is None:
        return run.start(live_volume(payments, time), output, mode="update")
    step = ProvisionalVolumeStep(run.step_folder, output, late, time, run.lateness)
    return run.start(payments, step)


def volume_table(spark: SparkSession, path: str) -> DayTable:
    """Return the table written by ``backfill_volumes``."""
    sums = {name: F.sum(name) for name in ("total_amount", "payment_count")}
    return _build_window_date_table(
        spark, path, VOLUME_WINDOW, Fold([*VOLUME_KEY, "window_end"], sums)
    )


def backfill_volumes(
    spark: SparkSession,
    archive_path: str,
    table_path: str,
    quarantine: FileSink,
    date_range: tuple[date, date] | None = None,
) -> None:
    """Recompute the volume table from a directory of JSON Lines payments, parsing it only once.

    Each UTC date partition with windows in the archive is fully overwritten; others are unchanged.
    If the archive also contains records outside the dates it covers, pass its first and last date
    as ``date_range``. Invalid lines that are already quarantined are not written again.
    """
    lines_df = spark.read.text(archive_path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("value").alias("msg_value"),
    )
    is_invalid = F.isnotnull("reason")
    settled_or_invalid_df = (
        inspect_payments(lines_df)
        .filter(is_invalid | is_settled())
        .withColumns(
            {name: F.when(is_invalid, F.col(name)) for name in lines_df.columns}
        )
        .drop("payment_id")
    )
    with storage.materialized(settled_or_invalid_df, "inspected") as inspected_df:
        invalid_df = inspected_df.filter(is_invalid).select(*QUARANTINED_LINE.names)
        quarantine.write(invalid_df.exceptAll(quarantine.read(spark)))
        volume_df = customer_volume(inspected_df.filter(~is_invalid))
        if date_range:
            volume_df = volume_df.filter(utc_date("window_start").between(*date_range))
        volume_table(spark, table_path).replace_days(volume_df)


def live_volume_table(spark: SparkSession, path: str) -> DayTable:
    """Return the table maintained by ``start_volume_upserts``."""
    fold = live_volume_fold("replayed_amount", "replayed_count")
    return _build_window_date_table(spark, path, STORED_VOLUME_WINDOW, fold)


def upsert_volumes(
    payments: DataFrame, table_path: str, change: Change, *, replayed: bool = False
) -> bool:
    """Upsert window totals for a batch of typed payments; return False if already applied.

    Only windows present in the batch are written. If ``replayed`` is set, the payments also count
    towards ``replayed_amount`` and ``replayed_count``.
    """
    replay_columns = {
        "replayed_amount": F.col("total_amount") if replayed else F.lit(0),
        "replayed_count": F.col("payment_count") if replayed else F.lit(0),
    }
    table = live_volume_table(payments.sparkSession, table_path)
    return table.add(live_volume(payments).withColumns(replay_columns), change)


def start_volume_upserts(
    payments: DataFrame, table_path: str, run: StreamRun, *, replayed: bool = False
) -> RunningJob:
    """Upsert each micro-batch into a volume table, including open windows and late payments.

    The table is the only state, so there is no lateness limit and executors are stateless. Batches
    are identified by batch ID and the checkpoint's query ID, regardless of checkpoint location.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        change = Change(run.query_id(batch_df.sparkSession), batch_id)
        upsert_volumes(batch_df, table_path, change, replayed=replayed)

    return run.start(payments, CallbackSink(upsert_batch))


def consume_volume_records(records: DataFrame) -> DataFrame:
    """Deduplicate at-least-once ``start_volume_records`` output and sum by customer and UTC day."""
    return deduplicated_daily_volume(decode_volumes(records))


def _build_window_date_table(
    spark: SparkSession, path: str, schema: StructType, fold: Fold
) -> DayTable:
    return DayTable(spark, path, schema, "window_date", utc_date("window_start"), fold)
