"""Null-handling helpers for filters, sorts and joins."""

from __future__ import annotations

import functools
import operator
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical AND."""
    return functools.reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return functools.reduce(operator.or_, conditions, F.lit(False))


def all_not_null(*names: str) -> Column:
    """Check whether all the named columns are non-null."""
    return all_of(F.col(name).isNotNull() for name in names)


def nulls_last(*names: str) -> list[Column | str]:
    """Build ascending nulls-last sort keys that also work in structs, which lack that option."""
    return [
        key for name in names for key in (F.isnull(name).alias(f"_no_{name}"), name)
    ]
