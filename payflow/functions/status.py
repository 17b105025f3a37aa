"""Exact-match predicates on the ``status`` column: ``'settled'`` and ``'Settled '`` don't match."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Payment and transaction statuses, as they appear in the source feeds.
PENDING = "Pending"
SETTLED = "Settled"
FAILED = "Failed"


def is_pending() -> Column:
    """Check whether the status is Pending."""
    return F.col("status").eqNullSafe(PENDING)


def is_settled() -> Column:
    """Check whether the status is Settled."""
    return F.col("status").eqNullSafe(SETTLED)


def is_failed() -> Column:
    """Check whether the status is Failed."""
    return F.col("status").eqNullSafe(FAILED)


def is_outcome() -> Column:
    """Check whether the status is terminal (Settled or Failed)."""
    return is_settled() | is_failed()
