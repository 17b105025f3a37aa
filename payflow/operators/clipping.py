"""Iterative sigma clipping per key, in exact integer arithmetic.

Each pass removes values more than a given number of standard deviations from the mean of the
remaining values, until a pass removes nothing. The remaining values always form a contiguous range,
so a pass only needs that range's count, sum and sum of squares.

Values are first aggregated into a histogram per key. Most keys have no outliers and converge in the
first pass. Of the rest, low-cardinality keys are clipped in vectorized NumPy batches.
High-cardinality keys are never collected into one task: each pass is a distributed aggregation.
"""

from __future__ import annotations

import itertools
import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payflow import storage
from payflow.operators.lookup import lookup_join

# Pickle this module by value so executors can run its UDFs without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_RESULT_SCHEMA = "low bigint, high bigint, kept_count bigint, mean double, stddev double, max_kept bigint"
_RESULT_COLUMNS = [
    "outcome.kept_count",
    "outcome.mean",
    "outcome.stddev",
    "outcome.max_kept",
]


def sigma_clip(
    rows: DataFrame,
    key: str,
    value: str,
    sigmas: int = 3,
    max_values_in_task: int = 100_000,
) -> DataFrame:
    """Return value_count and post-clipping kept_count, mean, stddev and max_kept per non-null key.

    ``value`` must be a non-null integer column. Clipping uses the population standard deviation and
    keeps values at exactly ``sigmas`` deviations. ``max_values_in_task`` selects between in-task
    and distributed execution and does not affect the result.
    """
    value_counts = rows.groupBy(key, F.col(value).alias("value")).agg(
        F.count("*").alias("copies")
    )
    histogram = storage.materialize(value_counts, "histogram")
    initial_stats = storage.materialize(
        _compute_initial_stats(histogram, key, sigmas), "first-pass"
    )
    unclipped = initial_stats.filter("keeps_all").selectExpr(
        key,
        "value_count",
        "value_count AS kept_count",
        "mean",
        "stddev",
        "high AS max_kept",
    )
    is_high_cardinality = F.col("distinct_values") > max_values_in_task
    keys_to_clip = initial_stats.filter("NOT keeps_all")
    flagged = lookup_join(
        histogram, keys_to_clip.select(key, is_high_cardinality.alias("is_wide")), key
    )
    results = unclipped.unionByName(
        _clip_within_tasks(flagged.filter("NOT is_wide"), key, sigmas)
    )
    large_keys = keys_to_clip.filter(is_high_cardinality).select(
        key, "value_count", "low", "high"
    )
    if large_keys.isEmpty():
        return results
    large_histogram = storage.materialize(flagged.filter("is_wide"), "wide-histogram")
    large_keys = storage.materialize(large_keys, "wide-keys")
    return results.unionByName(
        _clip_across_tasks(large_histogram, large_keys, key, sigmas)
    )


def _compute_initial_stats(histogram: DataFrame, key: str, sigmas: int) -> DataFrame:
    """Compute each key's range and moments, setting ``keeps_all`` if it provably has no outliers."""
    count, total, squares = _moments()
    # Same check as _run_clipping_pass, scaled by the count. Overflow gives null (inconclusive).
    scaled_variance = F.try_multiply(count, squares) - F.try_multiply(total, total)
    low, high = F.min("value"), F.max("value")
    deviations = (
        F.abs(count.cast("decimal(18,0)") * end - total) for end in (low, high)
    )
    max_deviation = F.greatest(*deviations)
    in_bounds = F.try_multiply(max_deviation, max_deviation) <= F.try_multiply(
        scaled_variance, F.lit(sigmas * sigmas)
    )
    return histogram.groupBy(key).agg(
        F.count("*").alias("distinct_values"),
        count.alias("value_count"),
        low.alias("low"),
        high.alias("high"),
        (total.cast("double") / count).alias("mean"),
        (F.sqrt(scaled_variance) / count).alias("stddev"),
        in_bounds.eqNullSafe(True).alias("keeps_all"),
    )


def _moments() -> list[Column]:
    exact_value = F.col("value").cast("decimal(19,0)")
    frequency = F.col("copies")
    return [
        F.sum(frequency),
        F.sum(exact_value * frequency),
        F.sum(exact_value * exact_value * frequency),
    ]


def _clip_within_tasks(histogram: DataFrame, key: str, sigmas: int) -> DataFrame:
    def clip(values: pa.Array, frequencies: pa.Array) -> pa.Array:
        return _all_passes(values, frequencies, sigmas)

    key_histograms = histogram.groupBy(key).agg(
        F.sum("copies").alias("value_count"),
        F.sort_array(F.collect_list(F.struct("value", "copies"))).alias("bars"),
    )
    result = F.arrow_udf(clip, _RESULT_SCHEMA)("bars.value", "bars.copies")
    return key_histograms.withColumn("outcome", result).select(
        key, "value_count", *_RESULT_COLUMNS
    )


def _clip_across_tasks(
    histogram: DataFrame, ranges: DataFrame, key: str, sigmas: int
) -> DataFrame:
    """Run distributed passes, saving each to shared storage so executor loss costs at most one."""
    spark = histogram.sparkSession
    folder = storage.make_scratch_path(histogram.sparkSession, "passes")
    clip_udf = F.udf(_run_clipping_pass, _RESULT_SCHEMA, useArrow=True)
    converged = F.col("outcome.low") <= F.col("min_kept")
    converged &= F.col("outcome.max_kept") <= F.col("outcome.high")

    for iteration in itertools.count():
        results = (
            lookup_join(histogram, ranges, key)
            .filter(F.col("value").between(F.col("low"), F.col("high")))
            .groupBy(key, "value_count")
            .agg(
                clip_udf(*_moments(), F.max("value"), F.lit(sigmas)).alias("outcome"),
                F.min("value").alias("min_kept"),
            )
        )
        results.write.parquet(f"{folder}/pass={iteration}")
        checkpoint = spark.read.schema(results.schema).parquet(
            f"{folder}/pass={iteration}"
        )
        ranges = checkpoint.filter(~converged).select(
            key, "value_count", "outcome.low", "outcome.high"
        )
        if ranges.isEmpty():
            break
    return (
        spark.read.parquet(folder)
        .filter(converged)
        .select(key, "value_count", *_RESULT_COLUMNS)
    )


def _run_clipping_pass(
    count: int, total: int, squares: int, greatest: int, sigmas: int
) -> tuple:
    """Return the inclusive clipping bounds, followed by the input's count, mean, stddev and max."""
    total, squares = int(total), int(squares)
    scaled_variance = count * squares - total * total
    # |value - mean| <= sigmas * stddev, with both sides multiplied by the count.
    threshold = math.isqrt(sigmas * sigmas * scaled_variance)
    low = -((threshold - total) // count)
    high = (total + threshold) // count
    return low, high, count, total / count, math.sqrt(scaled_variance) / count, greatest


def _all_passes(values: pa.Array, frequencies: pa.Array, sigmas: int) -> pa.Array:
    """Clip each key's ascending histogram until convergence and return the final pass's result.

    Each pass is vectorized over all unconverged keys. Moments are differences of
    arbitrary-precision prefix sums, so values on the boundary are compared exactly.
    """
    flat_values, weights = (
        lists.flatten().to_numpy() for lists in (values, frequencies)
    )
    end = values.value_lengths().to_numpy().cumsum()
    start, exact_values = np.append(0, end[:-1]), flat_values.astype(object)
    prefix_sums = [
        np.append(0, (weights * exact_values**power).cumsum()) for power in range(3)
    ]
    results = np.zeros((6, len(end)), object)
    active_keys = np.arange(len(end))
    while len(active_keys):
        moments = (sums[end] - sums[start] for sums in prefix_sums)
        results[:, active_keys] = np.frompyfunc(_run_clipping_pass, 5, 6)(
            *moments, exact_values[end - 1], sigmas
        )
        low, high = results[:2, active_keys].astype(np.int64)
        new_ranges = _search_lower_bounds(
            flat_values, low, start, end
        ), _search_lower_bounds(flat_values, high + 1, start, end)
        changed = (new_ranges[0] > start) | (new_ranges[1] < end)
        active_keys, start, end = (
            active_keys[changed],
            new_ranges[0][changed],
            new_ranges[1][changed],
        )
    field_names = [field.split()[0] for field in _RESULT_SCHEMA.split(",")]
    return pa.StructArray.from_arrays(list(map(pa.array, results)), field_names)


def _search_lower_bounds(
    values: np.ndarray, bounds: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    """Run a vectorized lower-bound binary search over multiple ascending ranges."""
    while (is_active := start < end).any():
        middle = (start + end) // 2
        is_below = is_active & (values.take(middle, mode="clip") < bounds)
        start = np.where(is_below, middle + 1, start)
        end = np.where(is_below, end, middle)
    return start
