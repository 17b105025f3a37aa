"""Streaming deduplication that keeps the first row per key, with no time limit.

``dropDuplicates`` keeps an arbitrary row from a batch and shuffles every duplicate, and a
stream-stream join matches every duplicate with every other. An aggregation in update mode selects
the first row deterministically, combines duplicates before the shuffle and keeps one small state
entry per key. It emits a key whenever a row arrives for it, so the results are filtered to those
that are new in the batch.

Run these queries in update mode; each result row is still emitted only once. They also work on
static DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payflow.functions.nulls import nulls_last, all_not_null
from payflow.functions.status import is_pending, is_settled
from payflow.schemas import MONEY

_BATCH_TIME = "_batch_time"


def with_batch_time(df: DataFrame) -> DataFrame:
    """Add the micro-batch timestamp column required by ``is_new``.

    On a stream, ``current_timestamp`` is the batch timestamp, which is stable across retries.
    """
    return df.withColumn(_BATCH_TIME, F.current_timestamp())


def is_new(condition: Column) -> Column:
    """Return an aggregate that is true if ``condition`` is first met in this micro-batch."""
    seen_at = F.when(condition, F.col(_BATCH_TIME))
    batch_time = F.current_timestamp()
    return F.min(seen_at).eqNullSafe(batch_time) & F.max(seen_at).eqNullSafe(batch_time)


def first_matching_row(condition: Column, tiebreak_col: str) -> Column:
    """Return an aggregate with ``arrived_at`` and ``tiebreak_col`` of the first matching row.

    Ties on ``arrived_at`` are broken by ``tiebreak_col``, ascending with nulls last.
    """
    return F.min(F.when(condition, F.struct("arrived_at", *nulls_last(tiebreak_col))))


def first_settlements(payments: DataFrame) -> DataFrame:
    """Deduplicate settled payments by id, amount and customer, keeping the first to arrive."""
    dedup_keys = ["payment_id", "amount", "customer_id"]
    match_all = F.lit(True)
    return (
        with_batch_time(payments.filter(is_settled()))
        .groupBy(*dedup_keys)
        .agg(
            first_matching_row(match_all, "settled_at").alias("first"),
            is_new(match_all).alias("is_new"),
        )
        .filter("is_new")
        .select(*dedup_keys, "first.settled_at", "first.arrived_at")
    )


def settlement_pairs(transactions: DataFrame) -> DataFrame:
    """Pair each transaction's first Pending and first Settled row once both have arrived."""
    status_events = transactions.filter(
        all_not_null("id") & (is_pending() | is_settled())
    )
    return (
        with_batch_time(status_events)
        .groupBy("id")
        .agg(
            first_matching_row(is_pending(), "amount").alias("pending"),
            first_matching_row(is_settled(), "amount").alias("settled"),
            (is_new(is_pending()) | is_new(is_settled())).alias("has_new_side"),
        )
        .filter(all_not_null("pending", "settled") & F.col("has_new_side"))
        .select(
            "id",
            F.col("pending.arrived_at").alias("pending_arrived_at"),
            F.col("settled.arrived_at").alias("settled_arrived_at"),
            F.col("pending.amount").alias("pending_amount"),
            F.col("settled.amount").alias("settled_amount"),
            (F.col("settled.amount") - F.col("pending.amount"))
            .cast(MONEY)
            .alias("amount_change"),
        )
    )
