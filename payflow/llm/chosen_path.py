"""Set similarity join using Chosen Path (Christiani, Pagh and Sivertsen, ICDE 2018).

Each set is embedded as a MinHash signature of 128 tokens. The fraction of tokens two sets share
approximates their Jaccard similarity. A run starts with all sets in one bucket. Each bucket samples
``1 / threshold`` token positions, seeded by its path, and partitions its sets by the token at each.
A similar pair is expected to share at least one child bucket, while other pairs quickly separate.

Small buckets are compared by brute force. Splitting also stops when a bucket's mean similarity is
close enough to the threshold, since it would only replicate the sets. This mean is taken over all
pairs in the bucket and computed from token frequencies. Runs are repeated until the probability
that all of them missed a pair at the threshold, given the depths they reached, is low enough.

Spark splits large buckets level by level. Once a bucket fits in a single task, the same recursion
continues locally.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payflow.llm import arrays, frames
from payflow.llm.components import find_component_roots
from payflow.llm.words import Words

NUM_TOKENS = 128

_PERMUTATIONS = arrays.mix64(np.arange(NUM_TOKENS)).astype(np.uint32) | 1
_PLANNED_DEPTH = 5
_MOST_SETS_IN_TASK = 4096
# Fraction of the false negative budget allocated to comparing signatures instead of full sets.
_SKETCH_MISS_FRACTION = 0.1


def embed(sets: Words) -> np.ndarray:
    """Return one MinHash signature row per set. Rows for empty sets are undefined."""
    elements = np.append(
        arrays.mix64(sets.hashes).astype(np.uint32), np.uint32(2**32 - 1)
    )
    starts = sets.bounds[:-1]
    permuted = np.empty_like(elements)
    min_hashes = [
        np.minimum.reduceat(np.multiply(elements, factor, out=permuted), starts)
        for factor in _PERMUTATIONS
    ]
    return np.stack(min_hashes, axis=1).view(np.int32)


@dataclass(frozen=True)
class ChosenPath:
    """Approximate search for pairs of sets with a Jaccard similarity of at least ``threshold``.

    ``recall`` is the probability of finding a pair exactly at the threshold. The probability rises
    steeply for more similar pairs.
    """

    threshold: float = 0.8
    recall: float = 0.999
    small_bucket: int = 128
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0.1 <= self.threshold <= 1 and 0 < self.recall < 1 and self.small_bucket > 1
        ):
            raise ValueError(
                "need a threshold from 0.1 to 1, a recall below 1 and buckets over 1"
            )

    def groups(self, sets_df: DataFrame) -> DataFrame:
        """Find overlapping groups of likely similar sets from rows of ``set_id`` and ``tokens``.

        Returns materialized rows of ``path``, ``first_set`` and ``set_id``. The first two columns
        form the group key.
        """
        depths: list[int] = []
        levels: list[tuple[DataFrame, DataFrame]] = []
        while self.miss_chance(depths) > 1 - self.recall:
            planned_depths = [max([_PLANNED_DEPTH, *depths])]
            while self.miss_chance(depths + planned_depths) > 1 - self.recall:
                planned_depths.append(planned_depths[0])
            new_levels, new_depths = self._descend(
                sets_df, range(len(depths), len(depths) + len(planned_depths))
            )
            levels, depths = levels + new_levels, depths + new_depths

        paths_df, buckets_df = (
            functools.reduce(DataFrame.union, dfs) for dfs in zip(*levels)
        )
        members_df = frames.materialize(
            paths_df.join(buckets_df, "path"), "final-buckets"
        )
        fits_in_task = F.col("size") <= _MOST_SETS_IN_TASK
        local_groups_df = frames.map_groups(
            members_df.filter(fits_in_task)
            .join(sets_df, "set_id")
            .select("path", "set_id", "tokens"),
            ["path"],
            self._finish_buckets,
            "path long, first_set long, set_id long",
        )
        large_groups_df = members_df.filter(~fits_in_task).select(
            *local_groups_df.columns
        )
        return frames.materialize(local_groups_df, "groups").union(large_groups_df)

    def miss_chance(self, depths: Sequence[int]) -> float:
        """Return the probability that runs of the given depths all miss a pair at the threshold."""
        similarity = np.arange(NUM_TOKENS + 1) / NUM_TOKENS
        extra_sample_prob, base_samples = math.modf(1 / self.threshold)
        miss_prob = np.ones(NUM_TOKENS + 1)
        for depth in depths:
            extinction_prob = np.zeros(NUM_TOKENS + 1)
            for _ in range(depth):
                child_miss_prob = 1 - similarity * (1 - extinction_prob)
                extinction_prob = child_miss_prob**base_samples * (
                    1 - extra_sample_prob + extra_sample_prob * child_miss_prob
                )
            miss_prob *= extinction_prob
        miss_prob[: self._min_shared_tokens] = 1
        return float(miss_prob @ self._shared_token_chances)

    @functools.cached_property
    def _shared_token_chances(self) -> np.ndarray:
        p, q = self.threshold, 1 - self.threshold
        counts = range(NUM_TOKENS + 1)
        return np.array(
            [math.comb(NUM_TOKENS, n) * p**n * q ** (NUM_TOKENS - n) for n in counts]
        )

    @functools.cached_property
    def _min_shared_tokens(self) -> int:
        miss_budget = _SKETCH_MISS_FRACTION * (1 - self.recall)
        return int(
            self._shared_token_chances.cumsum().searchsorted(miss_budget, "right")
        )

    def _descend(self, sets_df: DataFrame, run_ids: range) -> tuple[list, list[int]]:
        """Split buckets and return each level's paths and final buckets, and each run's depth.

        The task-local search of a final bucket counts as one additional level.
        """
        run_column = F.explode(F.sequence(F.lit(run_ids[0]), F.lit(run_ids[-1]))).alias(
            "run"
        )
        members_df = sets_df.select("*", run_column).withColumn(
            "path", F.xxhash64(F.lit(self.seed), "run")
        )
        # In a large corpus every set shares a token with unrelated sets, so split twice before the
        # first count. Most buckets are then singletons, so the first level checks size only.
        children_df = self._split(self._split(members_df))
        levels, depths, active_runs = [], dict.fromkeys(run_ids, 2), list(run_ids)
        while active_runs:
            depths |= {run_id: depths[run_id] + 1 for run_id in active_runs}
            children_df = frames.materialize(children_df.drop("tokens"), "paths")
            paths_df = children_df.select("set_id", "path")
            buckets_df = frames.materialize(self._buckets(children_df), "buckets")
            if levels:
                buckets_df = frames.materialize(
                    self._final_if_alike(buckets_df, paths_df, sets_df), "buckets"
                )
            pending_df = buckets_df.filter("NOT final")
            levels.append((paths_df, buckets_df.filter("final")))
            active_runs = pending_df.agg(F.collect_set("run")).first()[0]
            children_df = self._split(
                paths_df.join(pending_df, "path").join(sets_df, "set_id")
            )
        return levels, list(depths.values())

    def _split(self, members_df: DataFrame) -> DataFrame:
        extra_sample_prob, base_samples = math.modf(1 / self.threshold)
        num_samples = int(base_samples) + frames.in_sample(
            extra_sample_prob, "path"
        ).cast("int")
        samples_df = members_df.withColumn(
            "sample", F.explode(F.sequence(F.lit(1), num_samples))
        )
        position = F.pmod(F.xxhash64("path", "sample"), F.lit(NUM_TOKENS)).cast("int")
        child_path = F.xxhash64("path", "sample", F.get("tokens", position))
        return samples_df.select("set_id", "tokens", "run", child_path.alias("path"))

    def _buckets(self, children_df: DataFrame) -> DataFrame:
        size = F.count("*")
        buckets_df = children_df.groupBy("path").agg(
            F.min("run").alias("run"),
            F.min("set_id").alias("first_set"),
            size.alias("size"),
            (size <= _MOST_SETS_IN_TASK).alias("final"),
        )
        return buckets_df.filter(F.col("size") > 1)

    def _final_if_alike(
        self, buckets_df: DataFrame, paths_df: DataFrame, sets_df: DataFrame
    ) -> DataFrame:
        """Mark large buckets as ``final`` if their sets share enough tokens on average."""
        large_buckets_df = frames.materialize(
            buckets_df.filter("NOT final").select("path"), "large-buckets"
        )
        similarity_df = _mean_shared_tokens_by_path(
            paths_df.join(large_buckets_df, "path").join(sets_df, "set_id")
        )
        is_final = F.col("final") | (F.col("shared") >= self._min_shared_tokens)
        return (
            buckets_df.join(similarity_df, "path", "left")
            .withColumn("final", is_final)
            .drop("shared")
        )

    def _finish_buckets(
        self, members: pa.RecordBatch, bucket_bounds: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Search each bucket locally and yield the connected components of its similar pairs.

        The search repeats until its miss probability is at most that of one additional split.
        """
        tokens = members["tokens"].flatten().to_numpy().reshape(-1, NUM_TOKENS)
        paths = members["path"].to_numpy().view(np.uint64)
        depths = []
        pairs = []
        rows = np.arange(len(tokens))
        while self.miss_chance(depths) > self.miss_chance([1]):
            levels = list(
                self._search(tokens, rows, arrays.mix64(paths[rows] + len(depths)))
            )
            depths = [*depths, len(levels) - 1]
            pairs = pairs + levels
            rows = np.flatnonzero(
                (np.diff(bucket_bounds) > self.small_bucket).repeat(
                    np.diff(bucket_bounds)
                )
            )
        roots = find_component_roots(len(tokens), *np.hstack(pairs))

        set_ids = members["set_id"].to_numpy()
        min_set_ids = set_ids.copy()
        np.minimum.at(min_set_ids, roots, set_ids)
        columns = {
            "path": members["path"],
            "first_set": min_set_ids[roots],
            "set_id": set_ids,
        }
        yield pa.record_batch(columns).filter(np.bincount(roots)[roots] > 1)

    def _search(
        self, tokens: np.ndarray, rows: np.ndarray, paths: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Repeatedly split the given rows' buckets, yielding the row pairs found at each level."""
        extra_sample_prob, base_samples = math.modf(1 / self.threshold)
        while len(rows):
            order = paths.argsort()
            rows, paths = rows[order], paths[order]
            starts, counts = arrays.find_runs(paths)
            is_small = (counts <= self.small_bucket).repeat(counts)
            first_indices = starts.repeat(counts)
            is_similar = np.zeros(len(rows), bool)
            for bucket_index in np.flatnonzero(counts > self.small_bucket):
                bucket = slice(
                    starts[bucket_index], starts[bucket_index] + counts[bucket_index]
                )
                is_similar[bucket] = (
                    _mean_shared_tokens(tokens[rows[bucket]]) >= self._min_shared_tokens
                )
            similar_pairs = rows[is_small][
                self._close_pairs(tokens[rows[is_small]], paths[is_small])
            ]
            yield np.hstack(
                [similar_pairs, [rows[is_similar], rows[first_indices[is_similar]]]]
            )

            active_indices = np.flatnonzero(~is_small & ~is_similar)
            num_samples = int(base_samples) + (
                arrays.mix64(paths[active_indices]) < extra_sample_prob * 2.0**64
            )
            active_indices = active_indices.repeat(num_samples)
            sample_hashes = arrays.mix64(
                paths[active_indices]
                + arrays.concat_ranges(1, num_samples).view(np.uint64)
            )
            rows = rows[active_indices]
            paths = arrays.mix64(
                sample_hashes + tokens[rows, sample_hashes % NUM_TOKENS].view(np.uint32)
            )

    def _close_pairs(self, tokens: np.ndarray, paths: np.ndarray) -> np.ndarray:
        """Find row pairs with the same path and enough shared tokens by brute force.

        ``paths`` must be sorted.
        """
        pairs = [np.empty((2, 0), np.int64)]
        indices = np.arange(len(paths))
        for offset in itertools.count(1):
            indices = indices[indices + offset < len(paths)]
            indices = indices[paths[indices] == paths[indices + offset]]
            if not len(indices):
                return np.hstack(pairs)
            shared_counts = np.count_nonzero(
                tokens[indices] == tokens[indices + offset], axis=1
            )
            pairs.append(
                indices[shared_counts >= self._min_shared_tokens]
                + np.array([[0], [offset]])
            )


def _mean_shared_tokens(tokens: np.ndarray) -> float:
    """Return the mean number of shared tokens over all pairs of sets."""
    positional_tokens = tokens + (np.arange(NUM_TOKENS, dtype=np.int64) << 32)
    frequencies = arrays.find_runs(np.sort(positional_tokens, axis=None))[1]
    return frequencies @ (frequencies - 1) / (len(tokens) * (len(tokens) - 1))


def _mean_shared_tokens_by_path(members_df: DataFrame) -> DataFrame:
    """Return each ``path`` with the mean shared token count over its set pairs, as ``shared``."""
    tokens_df = members_df.select(
        "path", F.posexplode("tokens").alias("position", "token")
    )
    token_counts_df = tokens_df.groupBy("path", "position", "token").count()
    frequency = F.col("count").cast("double")
    bucket_size = F.sum(frequency) / NUM_TOKENS
    mean_shared = F.sum(frequency * (frequency - 1)) / (bucket_size * (bucket_size - 1))
    return token_counts_df.groupBy("path").agg(mean_shared.alias("shared"))
