"""Settled payment volume per customer and derived reports.

Customer IDs are matched exactly and null IDs form a single group. Null amounts are treated as
zero, and their rows are still counted.
"""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payflow.functions.columns import alias_columns
from payflow.functions.money import total
from payflow.functions.nulls import all_not_null
from payflow.functions.status import is_settled
from payflow.functions.time import (
    DAY,
    HOUR,
    TEN_MINUTES,
    WEEK,
    to_micros,
    period_start,
    add_duration,
    utc_date,
    week_start,
)
from payflow.operators.event_time import EventClock
from payflow.operators.percentiles import ranked_percentile, with_ranks
from payflow.operators.windows import session_aggregate, window_aggregate

VOLUME_KEY = ("customer_id", "window_start")


def _volume_aggregates() -> dict[str, Column]:
    return {"total_amount": total(), "payment_count": F.count("*")}


def customer_volume(
    payments: DataFrame,
    clock: EventClock = EventClock(),
    *,
    time: str = "settled_at",
    size: timedelta = TEN_MINUTES,
    step: timedelta | None = None,
    ignore_resends: bool = False,
    also: dict[str, Column] | None = None,
) -> DataFrame:
    """Compute the signed total and count of settled payments per customer and window of ``time``.

    With ``ignore_resends``, rows are deduplicated on customer, time, payment ID and amount.
    ``also`` adds aggregates or overrides a default one of the same name.
    """
    return window_aggregate(
        payments,
        keys=["customer_id"],
        time=time,
        size=size,
        step=step,
        aggregates=_volume_aggregates() | (also or {}),
        counted=is_settled(),
        distinct_by=["payment_id", "amount"] if ignore_resends else None,
        clock=clock,
    )


def live_volume(payments: DataFrame, time: str = "settled_at") -> DataFrame:
    """Compute ``customer_volume`` with ``last_arrived_at`` to track each window's freshness."""
    return customer_volume(
        payments, time=time, also={"last_arrived_at": F.max("arrived_at")}
    )


def payment_sessions(
    payments: DataFrame, clock: EventClock = EventClock(), gap: timedelta = TEN_MINUTES
) -> DataFrame:
    """Sessionize settled payments per non-null customer, since fixed windows would split bursts."""
    return session_aggregate(
        payments,
        keys=["customer_id"],
        time="settled_at",
        gap=gap,
        aggregates=_volume_aggregates(),
        counted=is_settled() & all_not_null("customer_id"),
        clock=clock,
    )


def window_details(payments: DataFrame, size: timedelta = TEN_MINUTES) -> DataFrame:
    """Compute counts, median and max amount, and first and last payment per customer window."""
    settled = payments.filter(is_settled() & all_not_null("settled_at")).select(
        "customer_id",
        period_start("settled_at", size).alias("window_start"),
        "payment_id",
        "amount",
        "settled_at",
    )
    sort_key = F.struct("settled_at", "payment_id")
    return (
        with_ranks(settled, VOLUME_KEY, "amount")
        .groupBy(*VOLUME_KEY)
        .agg(
            add_duration("window_start", size).alias("window_end"),
            F.count("*").alias("payment_count"),
            F.count_distinct("payment_id").alias("distinct_payments"),
            ranked_percentile("amount", 50).alias("median_amount"),
            F.max("amount").alias("max_amount"),
            F.min(sort_key)["payment_id"].alias("first_payment_id"),
            F.max(sort_key)["payment_id"].alias("last_payment_id"),
        )
    )


def rollup(windows: DataFrame) -> DataFrame:
    """Roll up customer windows to UTC hours, days and weeks, with each period's peak window amount.

    Every period falls within one week, so rows are shuffled once, before being exploded into the
    three grains.
    """
    period_starts = F.create_map(
        *(F.lit("hour"), period_start("window_start", HOUR)),
        *(F.lit("day"), period_start("window_start", DAY)),
        *(F.lit("week"), F.col("week")),
    )
    return (
        windows.withColumn("week", week_start("window_start"))
        .repartition("customer_id", "week")
        .select("*", F.explode(period_starts).alias("grain", "period_start"))
        .groupBy("customer_id", "week", "grain", "period_start")
        .agg(
            F.sum("total_amount").alias("total_amount"),
            F.sum("payment_count").alias("payment_count"),
            F.count("*").alias("window_count"),
            F.max("total_amount").alias("peak_window_amount"),
        )
        .drop("week")
    )


def deduplicated_daily_volume(windows: DataFrame) -> DataFrame:
    """Deduplicate finalized windows delivered at least once and sum them per customer and day."""
    return (
        windows.dropDuplicates(list(VOLUME_KEY))
        .groupBy("customer_id", utc_date("window_start").alias("window_date"))
        .agg(
            F.count("*").alias("window_count"),
            F.sum("total_amount").alias("total_amount"),
            F.sum("payment_count").alias("payment_count"),
        )
    )


def detect_spikes(
    windows: DataFrame,
    *,
    factor: int | Decimal = 5,
    min_history_windows: int = 5,
    lookback: timedelta = WEEK,
) -> DataFrame:
    """Find windows whose total exceeds ``factor`` times the customer's mean over ``lookback``.

    Each customer has one row per time window, so partition size is bounded even for hot keys.
    Lookback totals are the difference of two expanding frames, which Spark updates incrementally;
    a sliding frame would be recomputed for every row.
    """
    window_spec = Window.partitionBy("customer_id").orderBy("at")
    preceding_frame = window_spec.rangeBetween(Window.unboundedPreceding, -1)
    expired_frame = window_spec.rangeBetween(
        Window.unboundedPreceding, -to_micros(lookback) - 1
    )

    def aggregate_history(aggregate: Column) -> Column:
        return aggregate.over(preceding_frame) - F.zeroifnull(
            aggregate.over(expired_frame)
        )

    amount = F.col("total_amount")
    history_count = F.col("history_windows")
    history_amount = F.col("history_amount")
    return (
        windows.filter(all_not_null("customer_id"))
        .withColumn("at", F.unix_micros("window_start"))
        .select(
            *VOLUME_KEY,
            amount,
            aggregate_history(F.count("*")).alias("history_windows"),
            aggregate_history(F.sum(amount)).alias("history_amount"),
        )
        .filter(
            (history_count >= min_history_windows)
            & (history_amount > 0)
            & (amount * history_count > history_amount * factor)
        )
    )


def top_customers(payments: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top N non-null customers by settled volume per UTC day, with the day's total.

    Spark applies the rank limit within each task before the shuffle, so the final ranking for a
    day only reads the top N rows from each upstream task.
    """
    daily_customer_volume = (
        payments.filter(is_settled() & all_not_null("settled_at", "customer_id"))
        .groupBy(utc_date("settled_at").alias("settle_date"), "customer_id")
        .agg(*alias_columns(_volume_aggregates()))
    )
    rank_window = Window.partitionBy("settle_date").orderBy(
        F.desc("total_amount"), "customer_id"
    )
    ranked = daily_customer_volume.withColumn(
        "day_rank", F.row_number().over(rank_window)
    )
    # The count is always positive. Using it keeps both subplans identical, so they share one scan.
    day_amount = F.when(F.sum("payment_count") > 0, F.sum("total_amount"))
    daily_totals = daily_customer_volume.groupBy("settle_date").agg(
        day_amount.alias("day_amount")
    )
    return (
        ranked.filter(F.col("day_rank") <= top_n)
        .join(daily_totals, "settle_date")
        .select(
            "settle_date",
            "day_rank",
            "customer_id",
            *_volume_aggregates(),
            "day_amount",
        )
    )
