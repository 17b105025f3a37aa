"""Exact verification for a similarity join: count each set's links without emitting the pairs.

Candidate groups overlap because each search run finds mostly the same pairs. Each set is therefore
assigned to one home group, identified by the smallest set ID it shares a candidate group with. Only
home groups that co-occur in a candidate group are compared, so each pair of sets is checked at most
once. Large home groups are split into tiles, and each tile pair is compared by matrix
multiplication. The comparison emits one row per set rather than one per pair.

Jaccard distance is a metric, so sets within half the maximum distance of a centroid are all linked.
Links within such a clique are counted without pairwise comparison, which keeps the cost linear for
large clusters of near-identical texts. When many sets are close to the threshold, every pair can be
a link and must be checked. That work is quadratic but evenly distributed: each tile is shuffled as
a single row, and no task holds more than a few tiles.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payflow.llm import arrays, frames
from payflow.llm.components import find_component_roots
from payflow.llm.words import Words

_NO_CLIQUE = 0
_MATRIX_COLUMNS = 8192
_LINKS_SCHEMA = "set_id long, links long, root long"


def assign_home_groups(groups_df: DataFrame) -> DataFrame:
    """Assign each ``set_id`` a ``home``: the smallest set ID across its candidate groups."""
    return groups_df.groupBy("set_id").agg(F.min("first_set").alias("home"))


@dataclass(frozen=True)
class LinkCounter:
    """Count links between texts by comparing their word shingle sets tile by tile.

    ``tile_sets`` and ``tile_bytes`` set the approximate tile size. With ``classes_only``, sets
    known to be connected to a clique are merged into it and also skip pairwise comparison, so the
    link counts are not meaningful.
    """

    threshold: float
    shingle_words: int
    classes_only: bool = False
    tile_sets: int = 128
    tile_bytes: int = 2 << 20

    def count(self, groups_df: DataFrame, members_df: DataFrame) -> DataFrame:
        """Verify the candidate groups from ``ChosenPath`` and count each set's links.

        ``members_df`` is the materialized output of ``assign_home_groups`` with each set's
        ``content`` and ``copies``. Returns rows of ``set_id``, ``links`` and ``root``. A set's
        ``links`` sum to the total copies of the other sets similar to it, and the
        (``set_id``, ``root``) edges span each connected component of linked sets.
        """
        home_pairs_df = (
            groups_df.join(members_df, "set_id")
            .select("path", "first_set", "home")
            .distinct()
        )
        home_pairs_df = home_pairs_df.join(
            home_pairs_df.withColumnRenamed("home", "other"), ["path", "first_set"]
        )
        home_pairs_df = (
            home_pairs_df.filter("home <= other").select("home", "other").distinct()
        )

        members_df = members_df.withColumn("size", F.length("content"))
        cliques_df = frames.materialize(self._cliques(members_df), "cliques")
        assigned_df = members_df.drop("content").join(cliques_df, "set_id", "left")
        assigned_df = assigned_df.fillna({"clique": _NO_CLIQUE})
        parts_df = assigned_df.groupBy("home", "clique").agg(
            self._tile_count().alias("tiles"),
            F.sum("copies").alias("part_copies"),
            F.min("set_id").alias("part"),
        )
        parts_df = frames.materialize(parts_df, "parts")
        assigned_df = assigned_df.join(parts_df, ["home", "clique"])

        clique_links_df = assigned_df.filter(F.col("clique") != _NO_CLIQUE)
        clique_links_df = clique_links_df.selectExpr(
            "set_id", "part_copies - copies AS links", "part AS root"
        )
        tiles_df = (
            assigned_df.join(members_df.select("set_id", "content"), "set_id")
            .groupBy("part", _assign_tile().alias("tile"))
            .agg(F.collect_list(F.struct("set_id", "copies", "content")).alias("sets"))
        )
        paired_df = tiles_df.join(
            _build_tile_pairs(parts_df, home_pairs_df), ["part", "tile"]
        ).select("match.*", "sets")
        tile_links_df = frames.map_groups(
            paired_df, paired_df.columns[:-1], self._compare_tiles, _LINKS_SCHEMA
        )
        return tile_links_df.unionByName(clique_links_df)

    def _tile_count(self) -> Column:
        effective_size = F.greatest("size", F.lit(self.tile_bytes // self.tile_sets))
        return F.ceil(F.sum(effective_size) / self.tile_bytes)

    def _cliques(self, members_df: DataFrame) -> DataFrame:
        large_homes_df = (
            members_df.groupBy("home")
            .agg(self._tile_count().alias("tiles"))
            .filter("tiles > 1")
        )
        tiled_df = members_df.join(
            frames.materialize(large_homes_df, "large-homes"), "home"
        )
        tiled_df = tiled_df.select(
            "home", _assign_tile().alias("tile"), "set_id", "content"
        )
        schema = "set_id long, clique long"
        return frames.map_groups(tiled_df, ["home", "tile"], self._find_cliques, schema)

    def _find_cliques(
        self, members: pa.RecordBatch, tile_bounds: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Find each tile's clique and derive its ID by hashing the tile's centroid.

        The centroid is the set of shingles present in more than half of the tile's sets. Tiles
        holding variants of the same text compute the same centroid without any coordination.
        """
        sets = self._sets(members)
        clique_ids = np.full(len(members), _NO_CLIQUE)
        for start, stop in pairwise(tile_bounds):
            shingles = sets.hashes[sets.bounds[start] : sets.bounds[stop]]
            bounds = sets.bounds[start : stop + 1] - sets.bounds[start]
            unique_shingles, inverse, frequencies = np.unique(
                shingles, return_inverse=True, return_counts=True
            )
            in_centroid = 2 * frequencies > stop - start
            overlaps = arrays.segment_counts(in_centroid[inverse], bounds)
            union_sizes = np.diff(bounds) + np.count_nonzero(in_centroid) - overlaps
            in_clique = _meets_threshold(
                overlaps, union_sizes, (1 + self._exact_threshold) / 2
            )
            if self.classes_only:
                adjacency = self._similar(shingles, np.diff(bounds))
                roots = find_component_roots(stop - start, *np.nonzero(adjacency))
                in_clique = np.isin(roots, roots[in_clique])
            clique_ids[start:stop][in_clique] = (
                arrays.mix64(unique_shingles[in_centroid]).view(np.int64).sum() | 1
            )
        assignments = pa.record_batch(
            {"set_id": members["set_id"], "clique": clique_ids}
        )
        yield assignments.filter(clique_ids != _NO_CLIQUE)

    def _compare_tiles(
        self, batch: pa.RecordBatch, pair_bounds: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        members = pa.RecordBatch.from_struct_array(batch["sets"].flatten())
        tile_sizes = batch["sets"].value_lengths().to_numpy()
        sets = self._sets(members)
        tile_indices = arrays.parent_indices(tile_sizes)
        ids = members["set_id"].to_numpy()
        copies = members["copies"].to_numpy()
        link_counts = np.zeros_like(copies)
        roots = ids.copy()
        set_sizes = sets.counts
        for start, stop in pairwise(arrays.lengths_to_bounds(tile_sizes)[pair_bounds]):
            order = ids[start:stop].argsort()
            rows = start + order
            shingles = sets.hashes[sets.bounds[start] : sets.bounds[stop]]
            is_similar = self._similar(shingles, set_sizes[start:stop])[
                np.ix_(order, order)
            ]
            # A tile paired with itself appears only once; compare each of its sets with all others.
            side = (
                rows
                if tile_indices[start] == tile_indices[stop - 1]
                else tile_indices[rows]
            )
            adjacency = is_similar & (side[:, None] != side)
            link_counts[rows] = adjacency @ copies[rows]
            roots[rows] = ids[rows][
                find_component_roots(len(rows), *np.nonzero(adjacency))
            ]
        yield pa.record_batch(
            {"set_id": ids, "links": link_counts, "root": roots}
        ).filter(link_counts > 0)

    def _similar(self, shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        overlaps = _count_pairwise_overlaps(shingles, sizes)
        return _meets_threshold(
            overlaps, sizes[:, None] + sizes - overlaps, self._exact_threshold
        )

    def _sets(self, members: pa.RecordBatch) -> Words:
        return (
            Words.as_written(members["content"]).shingles(self.shingle_words).distinct()
        )

    @cached_property
    def _exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator()


def _assign_tile() -> Column:
    return F.pmod(F.xxhash64("set_id"), "tiles")


def _build_tile_pairs(parts_df: DataFrame, home_pairs_df: DataFrame) -> DataFrame:
    """Return a row for each (``part``, ``tile``) and each tile pair (``match``) it belongs to."""
    left_df = parts_df.select("home", "clique", "part", "tiles")
    right_df = left_df.toDF("other", "other_clique", "other_part", "other_tiles")
    pairs_df = home_pairs_df.join(left_df, "home").join(right_df, "other")
    needs_self_join = (F.col("part") == F.col("other_part")) & (
        F.col("clique") == _NO_CLIQUE
    )
    pairs_df = pairs_df.filter(
        F.expr("home < other OR part < other_part") | needs_self_join
    )

    pairs_df = pairs_df.withColumn(
        "tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    )
    start_tile = F.when(needs_self_join, F.col("tile")).otherwise(0)
    other_tile = F.explode(F.sequence(start_tile, F.col("other_tiles") - 1))
    pairs_df = pairs_df.repartition("part", "tile").withColumn("other_tile", other_tile)

    def build_tile_key(part_col: str, tile_col: str) -> Column:
        return F.struct(F.col(part_col).alias("part"), F.col(tile_col).alias("tile"))

    pair_key = F.struct("part", "tile", "other_part", "other_tile").alias("match")
    tile_keys = F.array_distinct(
        F.array(
            build_tile_key("part", "tile"), build_tile_key("other_part", "other_tile")
        )
    )
    return pairs_df.select(pair_key, F.inline(tile_keys))


def _count_pairwise_overlaps(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the matrix of intersection sizes for the sets concatenated in ``elements``.

    Only the off-diagonal entries are meaningful.
    """
    order = elements.argsort()
    _, frequencies = arrays.find_runs(elements[order])
    rows = arrays.parent_indices(sizes)[order][(frequencies > 1).repeat(frequencies)]
    frequencies = frequencies[frequencies > 1]
    columns = arrays.parent_indices(frequencies)
    bounds = arrays.lengths_to_bounds(frequencies)
    overlaps = np.zeros((len(sizes), len(sizes)), np.int64)
    for start in range(0, len(frequencies), _MATRIX_COLUMNS):
        stop = min(start + _MATRIX_COLUMNS, len(frequencies))
        entries = slice(bounds[start], bounds[stop])
        incidence = np.zeros((len(sizes), stop - start), np.float32)
        incidence[rows[entries], columns[entries] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps


def _meets_threshold(
    overlaps: np.ndarray, union_sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    return overlaps * threshold.denominator >= union_sizes * threshold.numerator
