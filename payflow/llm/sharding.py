"""Assign rows to shards with jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the shard count, with no hash ring or lookup table. Going
from ``n`` to ``n + 1`` shards moves one row in ``n + 1``, and only into the new shard. Everything
is implemented with Spark SQL expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payflow.llm import frames
from payflow.session import get_shuffle_partitions

# The multiplier of the algorithm's 64-bit linear congruential generator.
_LCG_MULTIPLIER = 2862933555777941757
_TWO_POW_32 = 1 << 32
# A key needs about ln(num_shards) jumps. The probability of reaching this limit is below 1e-50 for
# any shard count.
_MAX_JUMPS = 128
_CELLS_PER_TASK = 8


def jump_hash(key: Column, num_shards: int) -> Column:
    """Map a 64-bit key to a shard in ``[0, num_shards)``, matching the published algorithm."""
    if not 0 < num_shards < 2**31:
        raise ValueError("the number of shards must be a positive 32-bit integer")

    def make_state(key: Column, shard: Column, target: Column) -> Column:
        return F.struct(key.alias("key"), shard.alias("shard"), target.alias("target"))

    def jump(state: Column, _: Column) -> Column:
        def advance(key: Column) -> Column:
            stride = float(1 << 31) / (F.shiftrightunsigned(key, 33) + 1)
            return make_state(
                key, state["target"], ((state["target"] + 1) * stride).cast("long")
            )

        next_state = frames.let(_next_random(state["key"]), advance)
        return F.when(state["target"] < num_shards, next_state).otherwise(state)

    def finish(state: Column) -> Column:
        error = F.raise_error("a key did not settle on a shard")
        return F.when(
            state["target"] >= num_shards, state["shard"].cast("int")
        ).otherwise(error)

    zero = F.lit(0).cast("long")
    iterations = F.array_repeat(zero, min(num_shards, _MAX_JUMPS))
    return F.aggregate(
        iterations, make_state(key.cast("long"), zero, zero), jump, finish
    )


def shard_for_key(key: Column | str, num_shards: int) -> Column:
    """Return the shard for a key of any type, hashed as a string so integer width has no effect.

    Equal keys map to the same shard, as do all null keys.
    """
    key = F.col(key) if isinstance(key, str) else key
    return jump_hash(F.xxhash64(key.cast("string")), num_shards)


def with_shards(
    df: DataFrame,
    num_shards: int,
    key: str = "doc_id",
    tie_breakers: Sequence[str] = (),
) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's contiguous zero-based index within its shard.

    Slots are ordered by a hash of the key and tie breakers, which gives a deterministic pseudorandom
    order. Rows that tie on all of these get consecutive slots in arbitrary order, so pass tie
    breakers if the key may be skewed or null. To avoid sorting a whole shard, each is split into
    hash-range buckets whose row counts are computed first.
    """
    hash_col, bucket_col, offset_col, shard_col = (
        frames.temp_column_name() for _ in range(4)
    )
    buckets_per_shard = (
        _CELLS_PER_TASK * get_shuffle_partitions(df.sparkSession) // num_shards
    )
    df = df.withColumns(
        {
            hash_col: F.xxhash64(key, *tie_breakers),
            shard_col: shard_for_key(key, num_shards),
        }
    )
    df = df.withColumn(
        bucket_col, F.shiftright(hash_col, 64 - max(1, buckets_per_shard.bit_length()))
    )

    shard_window = Window.partitionBy(shard_col).orderBy(bucket_col)
    offsets = df.groupBy(shard_col, bucket_col).count()
    preceding_rows = F.sum("count").over(shard_window) - F.col("count")
    offsets = offsets.select(shard_col, bucket_col, preceding_rows.alias(offset_col))
    row_num = F.row_number().over(
        Window.partitionBy(shard_col, bucket_col).orderBy(hash_col, key, *tie_breakers)
    )
    sharded = df.join(offsets, [shard_col, bucket_col])
    sharded = sharded.withColumns(
        {"shard": F.col(shard_col), "slot": F.col(offset_col) + row_num - 1}
    )
    return sharded.drop(hash_col, bucket_col, offset_col, shard_col)


def get_reassigned_rows(
    df: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when resharding to ``new_num_shards``, with their new ``shard``."""
    if new_num_shards < num_shards:
        raise ValueError("shards can only be appended")
    return df.withColumn("shard", shard_for_key(key, new_num_shards)).filter(
        F.col("shard") >= num_shards
    )


def write_shards(
    df: DataFrame, path: str, num_shards: int, key: str = "doc_id"
) -> None:
    """Write a new Parquet dataset partitioned by ``shard``. Large shards span multiple files."""
    sharded = df.withColumn("shard", shard_for_key(key, num_shards))
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def _next_random(key: Column) -> Column:
    """Compute ``key * _LCG_MULTIPLIER + 1`` modulo 2 ** 64.

    Uses 32-bit halves because Spark may raise an error on integer overflow.
    """
    mult_high = _LCG_MULTIPLIER // _TWO_POW_32 + 1
    mult_low = _LCG_MULTIPLIER % _TWO_POW_32 - _TWO_POW_32

    def low_32_bits(value: Column) -> Column:
        return value.bitwiseAND(_TWO_POW_32 - 1)

    low = low_32_bits(key)
    high = F.shiftrightunsigned(key, 32)
    product = low * mult_low + 1
    high_bits = (
        F.shiftright(product, 32)
        + low_32_bits(low * mult_high)
        + low_32_bits(high * mult_low)
    )
    return F.shiftleft(high_bits, 32).bitwiseOR(low_32_bits(product))
