"""Streaming jobs that monitor transactions per customer."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame

from payflow.functions.nulls import all_not_null
from payflow.functions.status import is_settled
from payflow.reports.customers import (
    TRAILING_WEEK,
    counts_by_customer,
    limit_crossings,
    trailing_week_input_columns,
)
from payflow.schemas import (
    TIMESTAMP,
    MONEY,
    TEXT,
    TRANSACTION_AMOUNT,
    LONG,
    build_schema,
)
from payflow.sinks import Sink
from payflow.streaming.run import RunningJob, StreamRun
from payflow.streaming.trailing import start_trailing_totals

LATE_SETTLEMENT = build_schema(
    id=TEXT, customer_id=TEXT, created_at=TIMESTAMP, abs_amount=TRANSACTION_AMOUNT
)
TRAILING_WEEK_TOTAL = build_schema(
    LATE_SETTLEMENT, one_week_total_count=LONG, one_week_total_amount=MONEY
)
LIMIT_ALERT = build_schema(
    customer_id=TEXT,
    created_at=TIMESTAMP,
    added_amount=MONEY,
    one_week_total_amount=MONEY,
    one_week_total_count=LONG,
)
WEEKLY_LIMIT = Decimal("1000.00")


def start_running_counts(
    transactions: DataFrame, output: Sink, run: StreamRun, of: str = "*"
) -> RunningJob:
    """Emit the updated count for each customer in a micro-batch. State never expires."""
    return run.start(counts_by_customer(transactions, of), output, mode="update")


def start_trailing_week(
    transactions: DataFrame,
    output: Sink,
    run: StreamRun,
    *,
    late: Sink | None = None,
    waits_for_ties: bool = True,
) -> RunningJob:
    """Emit each settled transaction once, with its customer's totals over the last 168 hours.

    Late transactions are written to ``late`` with the ``LATE_SETTLEMENT`` schema.
    """
    return start_trailing_totals(
        transactions,
        TRAILING_WEEK,
        output,
        run,
        columns=["id", *trailing_week_input_columns()],
        counted=is_settled(),
        late=late,
        waits_for_ties=waits_for_ties,
    )


def start_limit_alerts(
    transactions: DataFrame,
    output: Sink,
    run: StreamRun,
    limit: Decimal = WEEKLY_LIMIT,
    *,
    late: Sink | None = None,
) -> RunningJob:
    """Emit an alert each time a customer's trailing-week settled total rises above ``limit``."""
    return start_trailing_totals(
        transactions,
        TRAILING_WEEK,
        output,
        run,
        columns=(
            ["id", *trailing_week_input_columns()]
            if late
            else trailing_week_input_columns()
        ),
        counted=is_settled() & all_not_null("customer_id", "amount"),
        finish=lambda totals: limit_crossings(totals, limit),
        late=late,
    )
