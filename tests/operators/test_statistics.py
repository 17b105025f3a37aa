"""Test exact percentiles and sigma clipping against pure Python references."""

from __future__ import annotations

import math
import random
import statistics
from fractions import Fraction

import pytest

from payflow.operators import clipping
from payflow.operators.clipping import sigma_clip
from payflow.operators.percentiles import ranked_percentile, with_ranks
from tests.support import collect_rows

SCHEMA = "key string, value long"


def flatten_groups(groups):
    return [(key, value) for key, values in groups.items() for value in values]


def test_percentiles_match_nearest_rank_method(table):
    rng = random.Random(4)
    groups = {
        "hot": [rng.choice([None, 7, rng.randrange(-999, 999)]) for _ in range(9_000)],
        "pair": [2, 1],
        None: [5, None, None],
        "unknown": [None],
    }
    percentiles = (1, 50, 95, 100)

    def compute_percentiles(values):
        sorted_values = sorted(value for value in values if value is not None) or [None]
        return [
            sorted_values[math.ceil(Fraction(len(sorted_values) * p, 100)) - 1]
            for p in percentiles
        ]

    ranked_df = with_ranks(
        table(SCHEMA, flatten_groups(groups), files=4), ["key"], "value"
    )
    result_df = ranked_df.groupBy("key").agg(
        *(ranked_percentile("value", p) for p in percentiles)
    )
    actual = {key: stats for key, *stats in collect_rows(result_df)}
    assert actual == {
        key: compute_percentiles(values) for key, values in groups.items()
    }


def clipped(values):
    while True:
        mean = Fraction(sum(values), len(values))
        variance = sum((value - mean) ** 2 for value in values) / len(values)
        inliers = [value for value in values if (value - mean) ** 2 <= 9 * variance]
        if inliers == values:
            return inliers
        values = inliers


@pytest.mark.parametrize(
    "max_values_in_task", [100_000, 2], ids=["in_tasks", "across_tasks"]
)
def test_sigma_clip_iterates_until_convergence(table, max_values_in_task):
    rng = random.Random(6)
    groups = {
        "single": [5],
        "equal": [7] * 40,
        "at_exactly_three_deviations": [0] * 9 + [10],
        "just_beyond": [0] * 10 + [10],
        "peeled": [rng.randrange(100) for _ in range(200)] + [10**3, 10**6, 10**10],
        "low_outlier": [10**9 + rng.randrange(9) for _ in range(50)] + [0],
    }
    result_df = sigma_clip(
        table(SCHEMA, flatten_groups(groups)), "key", "value", 3, max_values_in_task
    )
    actual = {key: stats for key, *stats in collect_rows(result_df)}
    assert actual.keys() == groups.keys()
    for key, values in groups.items():
        inliers = clipped(values)
        moments = statistics.mean(inliers), statistics.pstdev(inliers)
        assert actual[key] == pytest.approx(
            [len(values), len(inliers), *moments, max(inliers)], rel=1e-12
        )


def test_keys_without_outliers_skip_python_clipping(table, monkeypatch):
    monkeypatch.setattr(clipping, "_all_passes", None)
    groups = {
        "few": [1, 10**10],
        "at_the_bound": [0] * 9 + [10],
        "even": list(range(500)),
    }
    result_df = sigma_clip(table(SCHEMA, flatten_groups(groups)), "key", "value")
    assert dict(collect_rows(result_df, "key", "kept_count")) == {
        key: len(groups[key]) for key in groups
    }
