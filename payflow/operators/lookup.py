"""Skew-tolerant join against a lookup table with one row per key."""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payflow import storage
from payflow.session import get_shuffle_partitions

MAX_BROADCAST_BYTES = 16 << 20

_BUCKETS = 65_536
# Salted groups are hash-partitioned, so each must be much smaller than a partition to balance load.
_GROUPS_PER_TASK = 8


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Left join ``df`` to ``lookup_df`` on ``key``.

    The lookup table is broadcast if its source files fit in ``max_broadcast_bytes``; it must not
    have more rows than those files. Otherwise a shuffle join is used with hot keys salted: their
    rows are spread across several tasks, and the matching lookup row is replicated to each.
    """
    if storage.input_files_fit_in(lookup_df, max_broadcast_bytes):
        return df.join(F.broadcast(lookup_df), key, "left")

    hot_buckets = F.broadcast(_find_hot_buckets(df, key))
    num_salts = F.coalesce("_salts", F.lit(1))

    def with_salt_counts(side: DataFrame) -> DataFrame:
        return _with_bucket(side, key).join(hot_buckets, "_bucket", "left")

    # Salt by input partition ID, which, unlike a random salt, is stable across task retries.
    row_salt = F.pmod(F.spark_partition_id(), num_salts)
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    salted = with_salt_counts(df).select(*df.columns, row_salt.alias("_salt"))
    replicated = with_salt_counts(lookup_df).select(
        *lookup_df.columns, all_salts.alias("_salt")
    )
    return salted.join(replicated, [key, "_salt"], "left").drop("_salt")


def _with_bucket(df: DataFrame, key: str) -> DataFrame:
    return df.withColumn("_bucket", F.pmod(F.xxhash64(key), F.lit(_BUCKETS)))


def _find_hot_buckets(df: DataFrame, key: str) -> DataFrame:
    """Return the hash buckets that exceed the target group size, with a salt count for each.

    Counts cover the full input and are collected once, so both join sides use the same salts.
    """
    spark = df.sparkSession
    counts = dict(_with_bucket(df, key).groupBy("_bucket").count().collect())
    num_groups = min(get_shuffle_partitions(spark) * _GROUPS_PER_TASK, _BUCKETS // 2)
    target_size = sum(counts.values()) / num_groups
    salt_counts = {
        bucket: math.ceil(n / target_size)
        for bucket, n in counts.items()
        if n > target_size
    }
    columns = [
        pa.array(list(values), pa.int64())
        for values in (salt_counts, salt_counts.values())
    ]
    return spark.createDataFrame(pa.table(columns, names=["_bucket", "_salts"]))
