"""Reports on late data dropped by watermarks in windowed jobs, computed from the stored feed.

These reports compare every row with all rows that arrived strictly before it, which gives an upper
bound on data loss. A micro-batch job advances its watermark less often and drops fewer rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payflow import storage
from payflow.functions.money import total
from payflow.functions.nulls import all_not_null
from payflow.functions.status import is_settled
from payflow.functions.time import (
    DAY,
    SECOND,
    TEN_MINUTES,
    period_end,
    period_number,
    period_start,
    add_duration,
)
from payflow.operators.lookup import lookup_join
from payflow.operators.ordered import OrderedRows

CANDIDATE_DELAY_SECONDS = (0, 5, 60, 600, 3_600, 86_400, 604_800)


def dropped_payments(payments: DataFrame, size: timedelta = TEN_MINUTES) -> DataFrame:
    """Return settled payments that arrived after the watermark reached the end of their window.

    ``watermark_at`` is the watermark at arrival time. Rows of any status advance it.
    """
    output_cols = ("payment_id", "customer_id", "amount", "settled_at", "arrived_at")
    events = payments.filter(all_not_null("settled_at")).select(
        *output_cols, is_settled().alias("counted")
    )
    return (
        OrderedRows(events, [], [F.unix_micros("arrived_at")])
        .with_max_before({"watermark_at": F.col("settled_at")})
        .withColumn("window_end", period_end("settled_at", size))
        .filter(F.col("counted") & (F.col("watermark_at") >= F.col("window_end")))
        .select(*output_cols, "window_end", "watermark_at")
    )


def volume_corrections(payments: DataFrame, size: timedelta = TEN_MINUTES) -> DataFrame:
    """Return the emitted and corrected totals for customer windows with late payments."""
    is_on_time = ~_is_late(0)
    return (
        _with_window_close_times(payments, "settled_at", size, [0])
        .filter(is_settled())
        .groupBy("customer_id", period_start("settled_at", size).alias("window_start"))
        .agg(
            total(F.when(is_on_time, F.col("amount"))).alias("emitted_amount"),
            F.count_if(is_on_time).alias("emitted_count"),
            total().alias("correct_amount"),
            F.count("*").alias("correct_count"),
        )
        .filter(F.col("emitted_count") < F.col("correct_count"))
    )


def delay_costs(
    payments: DataFrame,
    transactions: DataFrame,
    delay_seconds: Sequence[int] = CANDIDATE_DELAY_SECONDS,
) -> DataFrame:
    """Compute the rows and absolute amount the volume and daily jobs would drop at each delay."""

    def build_drop_metrics(delay: int) -> Column:
        return F.struct(
            F.lit(delay).cast("long").alias("delay_seconds"),
            F.count("*").alias("row_count"),
            F.count_if(_is_late(delay)).alias("dropped_count"),
            total(F.when(_is_late(delay), F.abs("amount"))).alias("dropped_amount"),
        )

    def summarize_drops(feed: str, df: DataFrame) -> DataFrame:
        metrics = df.agg(
            F.array(*map(build_drop_metrics, delay_seconds)).alias("costs")
        )
        return metrics.select(F.lit(feed).alias("feed"), F.inline("costs"))

    payments_df = _with_window_close_times(
        payments, "settled_at", TEN_MINUTES, delay_seconds
    )
    transactions_df = _with_window_close_times(
        transactions, "created_at", DAY, delay_seconds
    )
    return summarize_drops("payments", payments_df.filter(is_settled())).union(
        summarize_drops("transactions", transactions_df)
    )


def _with_window_close_times(
    df: DataFrame, time: str, size: timedelta, delay_seconds: Sequence[int]
) -> DataFrame:
    """Add the arrival time that closed each row's window at each delay, dropping null event times.

    A window closes when the watermark first enters any later window. Close times come from a
    lookup table with one row per window, so the feed itself is neither sorted nor shuffled.
    """
    events = df.filter(all_not_null(time))
    # Include a zero delay so that every non-empty window appears in the lookup table.
    delays = sorted({0, *delay_seconds})
    watermark_windows = F.array(
        *(period_number(add_duration(time, -delay * SECOND), size) for delay in delays)
    )
    first_arrival_aggs = [
        F.min(F.when(F.col("choice") == delay_index, F.col("arrived_at"))).alias(
            f"landed_{delay}"
        )
        for delay_index, delay in enumerate(delays)
    ]
    windows = storage.materialize(
        events.groupBy(watermark_windows.alias("lands_in"))
        .agg(F.min("arrived_at").alias("arrived_at"))
        .select("arrived_at", F.posexplode("lands_in").alias("choice", "window"))
        .groupBy("window")
        .agg(*first_arrival_aggs),
        "windows",
    )
    close_times = OrderedRows(windows, [], [-F.col("window")]).with_min_before(
        {_closed_at_column_name(delay): F.col(f"landed_{delay}") for delay in delays}
    )
    windowed = events.withColumn("window", period_number(time, size))
    return lookup_join(
        windowed,
        close_times.select("window", *map(_closed_at_column_name, delays)),
        "window",
    )


def _closed_at_column_name(delay: int) -> str:
    return f"closed_at_{delay}"


def _is_late(delay: int) -> Column:
    return (F.col("arrived_at") > F.col(_closed_at_column_name(delay))).eqNullSafe(True)
