"""Incremental per-key aggregates, stored so that write cost scales with batch size.

Each batch is written as a new file set and merged with the earlier ones on read. Files are sorted
by key hash, so a lookup scans only that narrow column or, for a few keys, only some of its pages.
Size-tiered compaction periodically merges file sets of similar size, rewriting each row about
log(n) times over n batches.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payflow.functions.columns import alias_columns
from payflow.operators.bloom import with_bloom_match

KEY_HASH = "key_hash"
COMPACTION_FAN_IN = 6

_MAX_PUSHDOWN_HASHES = 1_000


@dataclass(frozen=True)
class Fold:
    """Merges rows with equal ``keys``, nulls included, using one aggregate per non-key column.

    The aggregates must give the same result when applied to partial results, as sum and max do.
    """

    keys: Sequence[str]
    combine: Mapping[str, Column]

    def __call__(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.keys).agg(*alias_columns(self.combine))

    def hashed(self, rows: DataFrame) -> DataFrame:
        """Add the ``KEY_HASH`` column."""
        return rows.withColumn(KEY_HASH, F.xxhash64(*self.keys))

    def matching(self, existing_df: DataFrame, rows: DataFrame) -> DataFrame:
        """Filter ``existing_df`` to the key hashes in ``rows``, which may be evaluated repeatedly.

        A small set of hashes is pushed down to the Parquet reader. A larger set builds a Bloom
        filter, so only candidate rows are shuffled for the exact semi join.
        """
        hashes_df = self.hashed(rows).select(KEY_HASH)
        if (
            len(hash_rows := hashes_df.take(_MAX_PUSHDOWN_HASHES + 1))
            <= _MAX_PUSHDOWN_HASHES
        ):
            return existing_df.filter(
                F.col(KEY_HASH).isin([value for (value,) in hash_rows])
            )
        flagged_df = with_bloom_match(
            existing_df, F.col(KEY_HASH), hashes_df, "_possible"
        )
        return (
            flagged_df.filter("_possible")
            .drop("_possible")
            .join(hashes_df, KEY_HASH, "left_semi")
        )


def kept_apart(sizes: Sequence[int]) -> int:
    """Return how many leading file sets to exclude from compaction, given sizes oldest first."""
    for num_retained in range(len(sizes) - COMPACTION_FAN_IN + 1):
        if sizes[num_retained] <= sum(sizes[num_retained + 1 :]):
            return num_retained
    return len(sizes)
