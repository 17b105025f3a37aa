"""Daily totals of the transaction feed.

Totals sum absolute amounts and counts exclude null amounts. Unless stated otherwise, rows are not
deduplicated, so a transaction with both a Pending and a Settled row is counted twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payflow.functions.columns import alias_columns
from payflow.functions.money import sum_absolute
from payflow.functions.nulls import all_not_null
from payflow.functions.time import DAY, UTC, utc_date
from payflow.operators.event_time import EventClock
from payflow.operators.windows import window_aggregate


def _total_aggregates() -> dict[str, Column]:
    return {"total_amount": sum_absolute(), "total_count": F.count("amount")}


def totals_per_day(
    transactions: DataFrame,
    clock: EventClock = EventClock(),
    *,
    zone: str = UTC,
    status: str | None = None,
) -> DataFrame:
    """Compute totals per ``created_at`` date in ``zone``, optionally filtered by ``status``."""
    return window_aggregate(
        transactions,
        keys=[],
        time="created_at",
        size=DAY,
        zone=zone,
        aggregates=_total_aggregates(),
        counted=None if status is None else F.col("status") == status,
        clock=clock,
    )


def totals_by_currency_and_status(transactions: DataFrame) -> DataFrame:
    """Compute UTC daily totals by currency and status, with subtotals for each and for the day.

    ``breakdown`` distinguishes a subtotal from a null currency or status. The input is
    pre-aggregated at the finest grain because grouping sets would expand every row into four.
    """
    day = "created_date"
    currency = "currency"
    status = "status"
    pre_aggregated = (
        transactions.filter(all_not_null("created_at"))
        .groupBy(utc_date("created_at").alias(day), currency, status)
        .agg(*alias_columns(_total_aggregates()))
    )
    # Ordered by grouping ID.
    grouping_sets = {
        "currency_status": [day, currency, status],
        "currency": [day, currency],
        "status": [day, status],
        "day": [day],
    }
    breakdown = F.get(F.lit(list(grouping_sets)), F.grouping_id().cast("int")).alias(
        "breakdown"
    )
    return (
        pre_aggregated.groupingSets(list(grouping_sets.values()), day, currency, status)
        .agg(breakdown, *(F.sum(name).alias(name) for name in _total_aggregates()))
        .select(day, "breakdown", currency, status, *_total_aggregates())
    )
