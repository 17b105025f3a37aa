"""Bloom filter for pre-filtering a large table before a join, to reduce shuffled data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum size of the broadcast filter in 64-bit words. This is enough for about 20 million keys;
# beyond that, the false positive rate rises and more rows reach the join.
_MOST_WORDS = 1 << 21
_BITS_PER_KEY = 4


def with_bloom_match(
    rows: DataFrame, key_hash: Column, target_hashes: DataFrame, name: str
) -> DataFrame:
    """Add a flag that is true if the row's 64-bit hash is in the single-column ``target_hashes``.

    The check uses a Bloom filter, so false positives are possible.
    """
    word_col = f"{name}_word"
    bits_col = f"{name}_bits"
    hash_col = f"{name}_hash"
    bloom = (
        target_hashes.toDF(hash_col)
        .groupBy(_word(hash_col).alias(word_col))
        .agg(F.bit_or(_bits(hash_col)).alias(bits_col))
    )
    probe_df = rows.withColumn(hash_col, key_hash)
    probe_df = probe_df.join(
        F.broadcast(bloom), _word(hash_col) == F.col(word_col), "left"
    )
    all_bits_set = (
        _bits(hash_col).bitwiseAND(F.col(bits_col)).eqNullSafe(_bits(hash_col))
    )
    return probe_df.withColumn(name, all_bits_set).drop(word_col, bits_col, hash_col)


def _word(hash_col: str) -> Column:
    return F.pmod(hash_col, F.lit(_MOST_WORDS))


def _bits(hash_col: str) -> Column:
    # shiftleft uses only the low six bits of the shift amount, so each term sets one bit of a word.
    shifts = range(64 - 6 * _BITS_PER_KEY, 64, 6)
    return F.expr(
        " | ".join(f"shiftleft(1L, int({hash_col} >>> {shift}))" for shift in shifts)
    )
