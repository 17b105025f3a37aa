"""Synthetic transactions for demonstrations and load tests."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payflow.functions.status import PENDING, SETTLED, is_settled
from payflow.functions.time import SECOND, to_micros
from payflow.schemas import OUTBOX_TRANSACTION

# Synthetic transaction parameters. Ranges are inclusive.
NUM_CUSTOMERS = 25
CUSTOMER_PREFIX = "customer-"
CURRENCY = "GBP"
AMOUNT_CENTS_RANGE = (250, 50_000)
AGE_SECONDS_RANGE = (86_400, 30 * 86_400 - 1)
SETTLEMENT_SECONDS_RANGE = (60, 3_599)


def generate_transactions(
    spark: SparkSession,
    count: int,
    *,
    seed: int = 0,
    now: datetime | None = None,
    customers: int = NUM_CUSTOMERS,
) -> DataFrame:
    """Generate outbox rows for ``count`` transactions in the month before ``now``, oldest first.

    Each has a Pending row followed by a Settled row. Values are derived from a hash of the seed and
    the transaction index, so the output is deterministic across partitionings and task retries.
    """
    now = now or datetime.now(timezone.utc)
    index = F.col("number")

    def random_int(salt: str, bounds: tuple[int, int]) -> Column:
        lower, upper = bounds
        hash_value = F.xxhash64(F.lit(seed), F.lit(salt), index)
        return lower + F.pmod(hash_value, F.lit(upper - lower + 1))

    digest = F.sha2(F.concat_ws("/", F.lit(seed), index), 256)
    uuid_v4 = F.regexp_replace(
        digest, "^(.{8})(.{4})(.{3})(.{3})(.{12}).*", "$1-$2-4$3-a$4-$5"
    )
    created_us = F.unix_micros(F.lit(now)) - random_int(
        "age", AGE_SECONDS_RANGE
    ) * to_micros(SECOND)
    settled_us = created_us + random_int(
        "settlement", SETTLEMENT_SECONDS_RANGE
    ) * to_micros(SECOND)
    index_df = spark.range(count).toDF("number")
    transactions = index_df.select(
        uuid_v4.alias("id"),
        F.concat(F.lit(CUSTOMER_PREFIX), random_int("customer", (1, customers))).alias(
            "customer_id"
        ),
        (random_int("amount", AMOUNT_CENTS_RANGE) / 100).alias("amount"),
        F.lit(CURRENCY).alias("currency"),
        F.timestamp_micros(created_us).alias("created_at"),
        F.timestamp_micros(settled_us).alias("settled_at"),
    )
    return (
        transactions.withColumn("status", F.explode(F.lit([PENDING, SETTLED])))
        .withColumn("settled_at", F.when(is_settled(), F.col("settled_at")))
        .select(*OUTBOX_TRANSACTION.names)
        .orderBy("created_at", "id", "status")
    )
