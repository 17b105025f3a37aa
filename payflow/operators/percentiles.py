"""Exact percentiles without collecting a group's values into a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payflow.operators.ordered import OrderedRows

_CUMULATIVE_COUNT = "_at_or_below"
_VALUE_COUNT = "_value_count"


def with_ranks(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Add the counts that ``ranked_percentile`` needs when aggregating by the same keys."""
    non_null = F.isnotnull(value_col).cast("long")
    ordered = OrderedRows(df, keys, [value_col])
    return ordered.with_running_sums(
        {_CUMULATIVE_COUNT: non_null}, key_totals={_VALUE_COUNT: non_null}
    )


def ranked_percentile(value_col: str, percent: int) -> Column:
    """Aggregate n non-null values to the nearest-rank percentile, at ceil(n * percent / 100)."""
    meets_rank = F.col(_CUMULATIVE_COUNT) * 100 >= F.col(_VALUE_COUNT) * percent
    return F.min(F.when(meets_rank, F.col(value_col)))
