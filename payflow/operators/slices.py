"""Range partitioning of each key's ordered rows into slices of roughly equal size.

A bounded number of rows is sampled as slice boundaries ("cuts"). Each key gets boundaries in
proportion to its row count, so most keys are not split, while a hot key gets as many slices as it
needs. A sort value sampled more than once has so many tied rows that they form their own hot slice
(a "flood"), which must not be shuffled to a single task.

Sampling only affects how work is distributed. It never drops rows from the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payflow.functions.nulls import all_of
from payflow.session import get_shuffle_partitions

SPLIT_KEY = "_split_key"
SLICE = "_slice"

_BOUNDARIES = "_cuts"


@dataclass(frozen=True)
class SliceConfig:
    """Boundary sampling settings. The two ``max_*`` limits cap all collected or broadcast data."""

    candidate_share: float = 0.002
    cuts_per_partition: int = 16
    min_cuts_per_key: int = 3
    max_cuts: int = 65_536
    max_bytes: int = 128 << 20


class Slices:
    """Slice boundaries, sampled once from ``rows`` so they are consistent across later scans.

    Attributes:
        needed: whether any key is split. Without keys, all rows form one group that is always split.
        has_floods: whether there are any hot slices.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        config: SliceConfig,
    ) -> None:
        self._keys = list(keys)
        self._order = list(order_by)
        boundaries = self._draw(rows, config)
        arrow_table = boundaries.toArrow()
        self._cuts = rows.sparkSession.createDataFrame(
            arrow_table, boundaries.schema
        ).drop("has_floods")
        self._most_cuts = (
            pc.max(pc.list_value_length(arrow_table[_BOUNDARIES])).as_py() or 0
        )
        self.needed = arrow_table.num_rows > 0
        self.has_floods = any(arrow_table["has_floods"].to_pylist())

    def label(self, rows: DataFrame) -> DataFrame:
        """Add ``SLICE``, which increases in sort order, and ``SPLIT_KEY``, null for unsplit keys."""
        return self._searched(rows, "left")

    def label_split_keys(self, rows: DataFrame) -> DataFrame:
        """Add the same columns as ``label``, keeping only the rows of split keys."""
        return self._searched(rows, "inner")

    def possible_floods(self) -> DataFrame:
        """Return each boundary's key and order columns, with the ID of a hot slice starting there."""
        boundaries = self._cuts.select(
            *self._keys, SPLIT_KEY, F.posexplode(_BOUNDARIES).alias("passed", "cut")
        )
        hot_slice_id = (2 * F.col("passed") + 1).alias(SLICE)
        return boundaries.select(*self._keys, "cut.*", SPLIT_KEY, hot_slice_id)

    def _draw(self, rows: DataFrame, config: SliceConfig) -> DataFrame:
        """Sample boundaries into a fixed number of buckets and return one row per split key."""
        target_count = config.cuts_per_partition * get_shuffle_partitions(
            rows.sparkSession
        )
        num_buckets = min(config.max_cuts, target_count)
        candidates = rows.sample(config.candidate_share, seed=1).select(
            F.struct(*self._keys, F.struct(*self._order).alias("_cut")).alias(
                "candidate"
            ),
            F.floor(F.rand(seed=1 << 32) * num_buckets).alias("place"),
            F.rand(seed=1 << 33).alias("lot"),
        )
        sampled = candidates.groupBy("place").agg(
            F.min_by("candidate", "lot").alias("winner")
        )
        size_bytes = F.octet_length(F.to_json("winner")).alias("_size")
        # If a key's boundaries take n times their byte budget, keep every n-th boundary.
        stride = F.ceil(F.max("_size") / (config.max_bytes / num_buckets))
        boundaries = (
            sampled.select("winner.*", size_bytes)
            .groupBy(*self._keys)
            .agg(
                F.sort_array(F.collect_list("_cut")).alias(_BOUNDARIES),
                stride.alias("_stride"),
            )
            .withColumn(
                _BOUNDARIES,
                F.filter(_BOUNDARIES, lambda _, i: (i + 1) % F.col("_stride") == 0),
            )
        )
        if self._keys:
            boundaries = boundaries.filter(
                F.size(_BOUNDARIES) >= config.min_cuts_per_key
            )
        duplicates = F.filter(
            _BOUNDARIES, lambda x, i: x.eqNullSafe(F.get(_BOUNDARIES, i + 1))
        )
        return boundaries.drop("_stride").withColumns(
            {
                SPLIT_KEY: F.monotonically_increasing_id(),
                "has_floods": F.size(duplicates) > 0,
            }
        )

    def _with_cuts(self, rows: DataFrame, how: str) -> DataFrame:
        if not self._keys:
            subqueries = {
                name: self._cuts.select(name).scalar()
                for name in (SPLIT_KEY, _BOUNDARIES)
            }
            return rows.withColumns(subqueries)
        key_aliases = {key: f"_cut_{key}" for key in self._keys}
        join_condition = all_of(
            F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
        )
        return rows.join(
            F.broadcast(self._cuts.withColumnsRenamed(key_aliases)), join_condition, how
        )

    def _searched(self, rows: DataFrame, how: str) -> DataFrame:
        """Assign a row past n boundaries to slice 2n, or 2n + 1 if the next two both equal it."""
        sort_key = F.col("_place")
        index = F.col("_passed")
        search_df = self._with_cuts(rows, how).withColumns(
            {"_place": F.struct(*self._order), "_passed": F.lit(0)}
        )
        # Unroll the binary search into one projection per step so it stays in generated code.
        for bit in reversed(range(self._most_cuts.bit_length())):
            step = 1 << bit
            past_boundary = F.get(_BOUNDARIES, index + (step - 1)) < sort_key
            search_df = search_df.withColumn(
                "_passed", index + F.when(past_boundary, step).otherwise(0)
            )
        is_hot = F.get(_BOUNDARIES, index + 1).eqNullSafe(sort_key).cast("int")
        # Use explode as an optimizer barrier. Otherwise Catalyst inlines the search into filters
        # and joins on the slice, producing an expression that doubles in size with every step.
        slice_id = F.explode(F.array(2 * index + is_hot))
        return search_df.select(*rows.columns, SPLIT_KEY, slice_id.alias(SLICE))


def is_hot_slice() -> Column:
    """Check whether a labelled row belongs to a hot slice of tied rows."""
    return F.col(SLICE) % 2 == 1
