"""Discover plans and load their reference SQL queries."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from payflow.plans.customers import queries as customers
from payflow.plans.daily import queries as daily
from payflow.plans.estimates import queries as estimates
from payflow.plans.lateness import queries as lateness
from payflow.plans.lifecycle import queries as lifecycle
from payflow.plans.messages import queries as messages
from payflow.plans.volume import queries as volume

Plan = Callable[[SparkSession, str], DataFrame]

_PLAN_GROUPS = (messages, volume, daily, customers, lifecycle, lateness, estimates)
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def all_plans() -> dict[str, Plan]:
    """Return all plans, keyed by name."""
    return {
        name: member
        for module in _PLAN_GROUPS
        for name, member in inspect.getmembers(module, inspect.isfunction)
        if member.__module__ == module.__name__ and not name.startswith("_")
    }


def load_plan_sql(plan: Plan) -> str | None:
    """Load the DuckDB query from a plan's ``.sql`` file, or return None if it has no such file.

    The query reads each table through a view of the same name. A ``{{name}}`` placeholder expands
    to the contents of ``name.sql``.
    """
    path = Path(inspect.getfile(plan)).with_name(f"{plan.__name__}.sql")
    return _expand_includes(path) if path.exists() else None


def _expand_includes(path: Path) -> str:
    def resolve_include(match: re.Match[str]) -> str:
        (include_path,) = Path(__file__).parent.glob(f"*/{match[1]}.sql")
        return _expand_includes(include_path)

    return _INCLUDE_PATTERN.sub(resolve_include, path.read_text(encoding="utf-8"))
