"""Running totals per key that a stateful step persists between batches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payflow.sinks.commits import CommitStore
from payflow.sinks.keyed import KEY_HASH, Fold

IS_NEW = "is_new"


def append_totals(
    batch_totals: DataFrame,
    fold: Fold,
    parts: list[str],
    store: CommitStore,
    retention_filter: Column | None = None,
) -> tuple[DataFrame, list[str]]:
    """Write a batch's totals as a new state part, compacting the parts when needed.

    Returns the batch's rows, flagged ``IS_NEW``, unioned with the existing rows that share their
    key hashes, and the updated list of parts. Compaction drops rows that fail ``retention_filter``.
    """

    def write_part(df: DataFrame) -> str:
        return store.add_part(fold.hashed(df).sortWithinPartitions(KEY_HASH))

    schema = fold.hashed(batch_totals).schema
    new_part = write_part(batch_totals)
    new_df = store.read_parts([new_part], schema)
    affected_df = new_df.withColumn(IS_NEW, F.lit(True))
    if parts:
        existing_df = fold.matching(store.read_parts(parts, schema), new_df)
        affected_df = affected_df.unionByName(
            existing_df.withColumn(IS_NEW, F.lit(False))
        )

    parts = [*parts, new_part]
    if (compaction_start := store.kept_apart(parts)) < len(parts):
        uncompacted_df = store.read_parts(parts[compaction_start:], schema)
        compacted_df = fold(
            uncompacted_df
            if retention_filter is None
            else uncompacted_df.filter(retention_filter)
        )
        parts[compaction_start:] = [
            write_part(compacted_df.select(*batch_totals.columns))
        ]
    return affected_df, parts
