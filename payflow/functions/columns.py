"""Helpers for aliasing columns and preventing predicate pushdown past expensive expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key, for use in ``select`` and ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def prevent_pushdown(column: Column) -> Column:
    """Wrap a column to block predicate pushdown while still allowing column pruning.

    Catalyst pushes a filter below a projection by inlining the projected expressions at every
    reference, which would parse a message several times. The always-true condition used here is
    nondeterministic, so Catalyst does not push anything past it.
    """
    return F.when(F.spark_partition_id() >= 0, column)
