"""Skew-tolerant window functions: running aggregates, row numbers and lag.

``Window.partitionBy(key).orderBy(time)`` sorts all rows of a key in a single task, which stops
working once one customer holds a third of a feed. This module first splits hot keys into slices:

1. One aggregation summarises each slice. These summaries, at most two per boundary, provide the
   values that each slice inherits from preceding slices.
2. The window function runs per slice, and its result is combined with the inherited value.
3. For a hot slice of tied rows (a "flood"), the result comes from the summaries alone, so its rows
   are not shuffled. Neither repeated timestamps nor duplicate rows cause skew.

If no key is hot, this is a plain window. Otherwise the input is read up to four times, though
shuffled only once, so it must be deterministic and should be materialized if expensive to compute.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payflow import storage
from payflow.functions.columns import alias_columns
from payflow.operators.slices import SLICE, SPLIT_KEY, Slices, SliceConfig, is_hot_slice
from payflow.session import get_shuffle_partitions

_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_MAX_ARRAY_LENGTH = 100_000


class OrderedRows:
    """Window operations per key, ordered ascending with nulls first; global if there are no keys.

    Each method returns the input rows with new columns. Null is treated as a regular key. If
    ``rows`` is an aggregate, pass its input as ``spread_like`` to avoid computing the aggregate
    just to sample slice boundaries.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[Column | str],
        slice_config: SliceConfig = SliceConfig(),
        spread_like: DataFrame | None = None,
    ) -> None:
        self._columns = rows.columns
        self._keys = list(keys)
        self._order = [
            col if isinstance(col, str) else f"_order_{i}"
            for i, col in enumerate(order_by)
        ]
        order_exprs = {
            name: col
            for name, col in zip(self._order, order_by)
            if isinstance(col, Column)
        }
        self._rows = rows.withColumns(order_exprs)
        sample_source = (
            self._rows if spread_like is None else spread_like.withColumns(order_exprs)
        )
        self._slices = Slices(sample_source, keys, self._order, slice_config)

        partition_cols = [*keys, SLICE] if self._slices.needed else keys
        self._in_slice = Window.partitionBy(*partition_cols).orderBy(*self._order)
        self._across_slices = Window.partitionBy(SPLIT_KEY).orderBy(SLICE)
        self._earlier_slices = self._across_slices.rowsBetween(*_PRECEDING_FRAME)

    def with_running_sums(
        self, sums: Mapping[str, Column], key_totals: Mapping[str, Column] | None = None
    ) -> DataFrame:
        """Add per-key running sums that include the current row and all rows tied with it.

        ``key_totals`` are summed over all of the key's rows in the same pass. Nulls count as zero.
        """
        local_exprs, inherited = {}, {}
        for name, value in sums.items():
            local_exprs[name] = F.sum(value).over(self._in_slice)
            exclusive_sum = F.sum(F.sum(value)).over(self._earlier_slices)
            inclusive_sum = F.sum(F.sum(value)).over(self._across_slices)
            inherited[name] = F.when(is_hot_slice(), inclusive_sum).otherwise(
                exclusive_sum
            )
        for name, value in (key_totals or {}).items():
            local_exprs[name] = F.sum(value).over(
                self._in_slice.rowsBetween(*_UNBOUNDED_FRAME)
            )
            key_total = F.sum(F.sum(value)).over(
                self._across_slices.rowsBetween(*_UNBOUNDED_FRAME)
            )
            inherited[name] = key_total - F.zeroifnull(
                F.when(~is_hot_slice(), F.sum(value))
            )
        return self._combined(
            local_exprs, inherited, lambda a, b: F.zeroifnull(a) + F.zeroifnull(b)
        )

    def with_max_before(self, values: Mapping[str, Column]) -> DataFrame:
        """Add the maximum of each value over the key's strictly preceding rows, or null if none.

        The ordering must be a single integer column.
        """
        return self._with_extremes_before(values, F.max, F.greatest)

    def with_min_before(self, values: Mapping[str, Column]) -> DataFrame:
        """Add the minimum of each value over the same frame as ``with_max_before``."""
        return self._with_extremes_before(values, F.min, F.least)

    def with_previous(self, name: str, carried: Sequence[str] = ()) -> DataFrame:
        """Add a struct of the previous row's order and ``carried`` columns; null for a key's first.

        The ordering must be unique within each key, since "previous" is undefined for tied rows.
        """
        row_struct = F.struct(*self._order, *carried)
        rows = self._inheriting(
            {name: F.lag(F.max(row_struct)).over(self._across_slices)}
        )
        previous = F.coalesce(
            F.lag(row_struct).over(self._in_slice), _inherited_column_name(name)
        )
        return self._finish(rows, {name: previous})

    def with_row_numbers(self, name: str, run_start: str | None = None) -> DataFrame:
        """Add consecutive row numbers per key, starting at 1.

        The keys and ordering must cover all columns, so that tied rows are exact duplicates and
        the numbering is deterministic.

        The output consists of runs of consecutive numbers, each within one partition. ``run_start``
        names a column for the run's first number, which allows writing by run without a shuffle.
        """
        unordered_cols = set(self._columns) - {*self._keys, *self._order}
        if unordered_cols:
            raise ValueError(
                f"the order leaves ties open: add {sorted(unordered_cols)}"
            )
        inherited = {
            "rows": F.sum(F.count("*")).over(self._earlier_slices),
            "own": F.count("*"),
        }
        offset = F.zeroifnull(_inherited_column_name("rows")).cast("long")

        def add_row_number(rows: DataFrame, number: Column, start: Column) -> DataFrame:
            return self._finish(
                rows, {name: number} | ({run_start: start} if run_start else {})
            )

        row_number = offset + F.row_number().over(self._in_slice)
        if not self._slices.has_floods:
            return add_row_number(self._inheriting(inherited), row_number, offset + 1)
        summaries = storage.materialize(self._summaries(inherited), "summaries")
        hot_slices = self._slices.possible_floods().join(
            F.broadcast(summaries), [SPLIT_KEY, SLICE]
        )
        duplicates = _explode_range(
            hot_slices, offset + 1, offset + F.col(_inherited_column_name("own"))
        )
        return add_row_number(
            self._joined(summaries).filter(~is_hot_slice()), row_number, offset + 1
        ).union(add_row_number(duplicates, F.col("_number"), F.col("_run")))

    def _with_extremes_before(
        self, values: Mapping[str, Column], aggregate: Callable, combine: Callable
    ) -> DataFrame:
        local_exprs, inherited = {}, {}
        for name, value in values.items():
            local_exprs[name] = aggregate(value).over(
                self._in_slice.rangeBetween(*_PRECEDING_FRAME)
            )
            inherited[name] = aggregate(aggregate(value)).over(self._earlier_slices)
        return self._combined(local_exprs, inherited, combine)

    def _combined(
        self,
        local_exprs: Mapping[str, Column],
        inherited: Mapping[str, Column],
        combine: Callable[[Column, Column], Column],
    ) -> DataFrame:
        """Combine each slice-local window result (null in hot slices) with its inherited value."""

        def add_results(rows: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
            results = {
                name: combine(exprs[name], F.col(_inherited_column_name(name)))
                for name in local_exprs
            }
            return self._finish(rows, results)

        if not self._slices.has_floods:
            return add_results(self._inheriting(inherited), local_exprs)
        rows = self._joined(
            storage.materialize(self._summaries(inherited), "summaries")
        )
        hot_rows = add_results(
            rows.filter(is_hot_slice()), dict.fromkeys(local_exprs, F.lit(None))
        )
        return add_results(rows.filter(~is_hot_slice()), local_exprs).union(hot_rows)

    def _inheriting(self, inherited: Mapping[str, Column]) -> DataFrame:
        """Add each slice's inherited values, given as aggregates over slices, to its rows."""
        if self._slices.needed:
            return self._joined(self._summaries(inherited))
        return self._rows.withColumns(
            {_inherited_column_name(name): F.lit(None) for name in inherited}
        )

    def _summaries(self, inherited: Mapping[str, Column]) -> DataFrame:
        columns = [
            column.alias(_inherited_column_name(name))
            for name, column in inherited.items()
        ]
        return (
            self._slices.label_split_keys(self._rows)
            .groupBy(SPLIT_KEY, SLICE)
            .agg(*columns)
        )

    def _joined(self, summaries: DataFrame) -> DataFrame:
        labelled = self._slices.label(self._rows)
        return labelled.join(F.broadcast(summaries), [SPLIT_KEY, SLICE], "left")

    def _finish(self, rows: DataFrame, results: Mapping[str, Column]) -> DataFrame:
        return rows.select(*self._columns, *alias_columns(results))


def _inherited_column_name(name: str) -> str:
    return f"_inherited_{name}"


def _explode_range(rows: DataFrame, first: Column, last: Column) -> DataFrame:
    """Repeat each row for every ``_number`` in [first, last], repartitioned by ``_run``."""
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    run_length = (
        F.ceil((last - first + 1) / num_partitions / _MAX_ARRAY_LENGTH)
        * _MAX_ARRAY_LENGTH
    )

    def explode_sequence(
        start: Column, length: Column | int, step: Column | int
    ) -> Column:
        return F.explode(
            F.sequence(start, F.least(start + length - 1, last), F.lit(step))
        )

    return (
        rows.withColumn("_run", explode_sequence(first, last - first + 1, run_length))
        .repartition(num_partitions, "_run")
        .withColumn(
            "_batch", explode_sequence(F.col("_run"), run_length, _MAX_ARRAY_LENGTH)
        )
        .withColumn("_number", explode_sequence(F.col("_batch"), _MAX_ARRAY_LENGTH, 1))
    )
