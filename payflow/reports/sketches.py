"""Approximate aggregations based on small, mergeable sketches.

Each task builds a sketch of bounded size and only the sketches are shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType

from payflow.functions.money import from_cents, to_cents
from payflow.functions.nulls import all_not_null
from payflow.functions.status import is_settled
from payflow.functions.time import HOUR, WEEK, millis_between, utc_date
from payflow.operators.event_time import EventClock
from payflow.operators.windows import window_aggregate
from payflow.reports.lifecycle import is_valid_settlement
from payflow.schemas import LONG, build_schema

CUSTOMER_SKETCH = build_schema(
    settle_date=DateType(), payment_count=LONG, customers=BinaryType()
)

# 2 ** 14 HyperLogLog buckets take 16 KB and have a standard error of 0.8 %.
_HLL_BUCKET_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000
# Number of intermediate groups in the two-stage merge of per-task sketches.
_MERGE_GROUPS = 512


def daily_customer_sketches(payments: DataFrame) -> DataFrame:
    """Compute the settled payment count and a HyperLogLog sketch of customers per UTC day."""
    # Hash first because the sketch would ignore an empty-string customer ID.
    customer_sketch = F.hll_sketch_agg(F.xxhash64("customer_id"), _HLL_BUCKET_BITS)
    return (
        payments.filter(is_settled() & all_not_null("settled_at", "customer_id"))
        .groupBy(utc_date("settled_at").alias("settle_date"))
        .agg(F.count("*").alias("payment_count"), customer_sketch.alias("customers"))
    )


def active_customers(sketches: DataFrame) -> DataFrame:
    """Estimate daily and rolling seven-day distinct customers using only the daily sketches.

    A day may have several sketches, for example one per ingested batch.
    """
    is_same_day = F.col("age") == 0
    daily_sketch = F.hll_union_agg(F.when(is_same_day, F.col("customers")))
    return (
        sketches.withColumn("age", F.explode(F.lit(list(range(WEEK.days)))))
        .groupBy(F.date_add("settle_date", "age").alias("settle_date"))
        .agg(
            F.sum(F.when(is_same_day, F.col("payment_count"))).alias("payment_count"),
            F.hll_sketch_estimate(daily_sketch).alias("day_customers"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("week_customers"),
        )
        .filter(all_not_null("payment_count"))
    )


def amount_quantiles(transactions: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 of settled absolute amounts per currency and UTC creation date."""
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        to_cents(F.abs("amount")), [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        transactions.filter(is_settled() & all_not_null("created_at", "amount"))
        .groupBy("currency", utc_date("created_at").alias("created_date"))
        .agg(
            F.count("*").alias("amount_count"),
            *(
                from_cents(quantiles[i]).alias(f"p{p}_amount")
                for i, p in enumerate(percentiles)
            ),
        )
    )


def hourly_delay_quantiles(
    transactions: DataFrame, clock: EventClock = EventClock()
) -> DataFrame:
    """Estimate the p50 and p95 settlement delay per UTC settlement hour."""
    delay = millis_between("created_at", "settled_at")
    quantiles = F.percentile_approx(delay, [0.5, 0.95], _QUANTILE_ACCURACY)
    hourly_stats = window_aggregate(
        transactions,
        keys=[],
        time="settled_at",
        size=HOUR,
        aggregates={
            "row_count": F.count("*"),
            "p50_ms": quantiles[0],
            "p95_ms": quantiles[1],
        },
        counted=is_valid_settlement(),
        clock=clock,
    )
    return hourly_stats.withColumnRenamed("window_start", "hour_start").drop(
        "window_end"
    )


def heavy_hitter_customers(
    transactions: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find customers with at least ``min_share`` of all rows, in one pass with bounded memory.

    Customers less than ``tolerance`` below that share may also be returned, and the error in
    ``row_estimate`` is at most ``tolerance`` times the total row count. The frequent-items sketch
    is sized for a third of that error, and the threshold is the midpoint of the tolerance band.
    """
    threshold = min_share - tolerance / 2
    top_k = math.ceil(1 / (min_share - tolerance))
    max_tracked = max(top_k, math.ceil(8 / tolerance))
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("customer_id"), F.lit(max_tracked)
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(max_tracked)
    )
    top_items = F.call_function("approx_top_k_estimate", F.col("sketch"), F.lit(top_k))
    return (
        transactions.filter(all_not_null("customer_id"))
        .withColumn("group", F.pmod(F.spark_partition_id(), F.lit(_MERGE_GROUPS)))
        .groupBy("group")
        .agg(sketch.alias("sketch"), F.count("*").alias("rows"))
        # Group by a constant because a global sketch merge fails on empty input.
        .groupBy(F.lit("all"))
        .agg(merged_sketch.alias("sketch"), F.sum("rows").alias("total_rows"))
        .withColumn("leaders", top_items)
        .select(F.inline("leaders").alias("customer_id", "row_estimate"), "total_rows")
        .filter(F.col("row_estimate") >= F.col("total_rows") * threshold)
    )
