"""Lifecycle reports and data quality checks for payments and transactions, from Pending to outcome.

Transaction reports reduce each ID's rows with aggregates that support map-side partial
aggregation, so a hot key costs no more than its share of the scan.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payflow import storage
from payflow.functions.columns import alias_columns
from payflow.functions.money import coalesce_to_zero, total
from payflow.functions.nulls import any_of, nulls_last, all_not_null
from payflow.functions.status import is_failed, is_outcome, is_pending, is_settled
from payflow.functions.time import (
    HOUR,
    MILLISECOND,
    TEN_MINUTES,
    millis_between,
    period_start,
    add_duration,
    utc_date,
)
from payflow.operators.ordered import OrderedRows
from payflow.operators.percentiles import ranked_percentile, with_ranks

_DETAIL_COLUMNS = ("created_at", "customer_id", "currency", "amount")


def outcomes_per_day(transactions: DataFrame) -> DataFrame:
    """Count and sum settled, failed and open transactions per UTC creation date.

    Each transaction is counted once, using its earliest creation date and maximum absolute amount.
    A transaction that both failed and settled counts as settled.
    """
    outcome = (
        F.when(F.bool_or(is_settled()), "settled")
        .when(F.bool_or(is_failed()), "failed")
        .otherwise("open")
    )
    outcomes_by_id = (
        transactions.filter(all_not_null("id"))
        .groupBy("id")
        .agg(
            utc_date(F.min("created_at")).alias("created_date"),
            F.max(F.abs("amount")).alias("amount"),
            outcome.alias("outcome"),
        )
    )
    conditions = {
        name: F.col("outcome") == name for name in ("settled", "failed", "open")
    }
    counts = [
        F.count_if(condition).alias(f"{name}_count")
        for name, condition in conditions.items()
    ]
    amounts = [
        total(F.when(condition, F.col("amount"))).alias(f"{name}_amount")
        for name, condition in conditions.items()
    ]
    return (
        outcomes_by_id.filter(all_not_null("created_date"))
        .groupBy("created_date")
        .agg(*counts, *amounts)
    )


def is_valid_settlement() -> Column:
    """Check that a row is Settled, has both timestamps and did not settle before its creation."""
    return is_settled() & (F.col("settled_at") >= F.col("created_at"))


def settlement_delays(transactions: DataFrame, **also: Column) -> DataFrame:
    """Return id, created_at and delay_ms for each transaction's earliest valid settlement.

    ``also`` specifies additional aggregates over the transaction's valid settlements.
    """
    earliest = F.min(F.struct("settled_at", "created_at"))
    return (
        transactions.filter(all_not_null("id") & is_valid_settlement())
        .groupBy("id")
        .agg(
            earliest["created_at"].alias("created_at"),
            millis_between(earliest["created_at"], earliest["settled_at"]).alias(
                "delay_ms"
            ),
            *alias_columns(also),
        )
    )


def delay_percentiles_per_day(transactions: DataFrame) -> DataFrame:
    """Compute exact settlement delay percentiles and the count over 1 h per UTC creation date."""
    delays = settlement_delays(transactions).select(
        utc_date("created_at").alias("created_date"), "delay_ms"
    )
    return (
        with_ranks(storage.materialize(delays, "delays"), ["created_date"], "delay_ms")
        .groupBy("created_date")
        .agg(
            F.count("*").alias("transaction_count"),
            *(ranked_percentile("delay_ms", p).alias(f"p{p}_ms") for p in (50, 95, 99)),
            F.max("delay_ms").alias("max_ms"),
            F.count_if(F.col("delay_ms") > HOUR // MILLISECOND).alias(
                "over_hour_count"
            ),
        )
    )


def exposure_per_hour(transactions: DataFrame) -> DataFrame:
    """Compute the count and amount of transactions known to be pending at the end of each UTC hour.

    A transaction is pending from the arrival of its first Pending row until the arrival of its
    first outcome. Hours in which no transaction opens or closes are omitted.
    """
    arrived_at = F.col("arrived_at")
    amount = F.col("amount")
    sign = F.col("sign")
    pending_intervals = (
        transactions.filter(all_not_null("id") & (is_pending() | is_outcome()))
        .groupBy("id")
        .agg(
            F.min(F.when(is_pending(), arrived_at)).alias("opened_at"),
            F.min(F.when(is_outcome(), arrived_at)).alias("closed_at"),
            F.max(F.when(is_pending(), F.abs(amount))).alias("amount"),
        )
        .filter(F.isnull("closed_at") | (F.col("closed_at") > F.col("opened_at")))
    )
    endpoints = F.stack(F.lit(2), F.lit(1), "opened_at", F.lit(-1), "closed_at").alias(
        "sign", "at"
    )
    hourly_deltas = (
        pending_intervals.select(amount, endpoints)
        .filter(all_not_null("at"))
        .groupBy(period_start("at", HOUR).alias("hour_start"))
        .agg(
            F.count_if(sign > 0).alias("opened_count"),
            F.count_if(sign < 0).alias("closed_count"),
            total(sign * amount).alias("amount"),
        )
    )
    ordered = OrderedRows(
        storage.materialize(hourly_deltas, "hours"), [], ["hour_start"]
    )
    net_opened = F.col("opened_count") - F.col("closed_count")
    running_totals = ordered.with_running_sums(
        {"open_count": net_opened, "open_amount": amount}
    )
    return running_totals.withColumn(
        "open_amount", coalesce_to_zero("open_amount")
    ).drop("amount")


def audit(transactions: DataFrame) -> DataFrame:
    """Return one row per transaction and violated data quality rule.

    A valid transaction has a Pending row, exactly one outcome status, and non-null, consistent
    detail columns. Only its Settled rows have a settlement time, which must not precede creation.
    """
    has_invalid_settled_at = F.when(is_pending(), all_not_null("settled_at")).otherwise(
        is_settled()
        & (F.isnull("settled_at") | (F.col("settled_at") < F.col("created_at")))
    )
    checks = {
        "no_pending": ~F.bool_or(is_pending()),
        "no_outcome": ~F.bool_or(is_outcome()),
        "two_outcomes": F.bool_or(is_settled()) & F.bool_or(is_failed()),
        "unknown_status": F.bool_or(~is_pending() & ~is_outcome()),
        "missing_field": F.bool_or(~all_not_null(*_DETAIL_COLUMNS)),
        "twins_differ": any_of(F.min(name) != F.max(name) for name in _DETAIL_COLUMNS),
        "bad_settled_at": F.bool_or(has_invalid_settled_at),
    }
    violations = F.array(
        *(F.when(condition, issue) for issue, condition in checks.items())
    )
    return (
        transactions.filter(all_not_null("id"))
        .groupBy("id")
        .agg(violations.alias("issues"), F.count("*").alias("row_count"))
        .select("id", F.explode("issues").alias("issue"), "row_count")
        .filter(all_not_null("issue"))
    )


def status_transitions(payments: DataFrame) -> DataFrame:
    """Count status transitions between a payment's consecutive events, including self-transitions.

    Events are ordered by arrival time, then status. Duplicate events are counted rather than
    sorted: n identical events produce n - 1 transitions with zero wait time.
    """
    events = payments.filter(all_not_null("payment_id"))
    distinct_events = events.groupBy("payment_id", "arrived_at", "status").agg(
        F.count("*").alias("copies")
    )
    sort_keys = ["arrived_at", *nulls_last("status")]
    ordered = OrderedRows(
        distinct_events, ["payment_id"], sort_keys, spread_like=events
    )

    def build_transition(
        from_status_col: str, from_time_col: str, count: Column
    ) -> Column:
        return F.struct(
            F.col(from_status_col).alias("from_status"),
            millis_between(from_time_col, "arrived_at").alias("wait_ms"),
            count.cast("long").alias("transitions"),
        )

    from_previous = build_transition(
        "previous.status", "previous.arrived_at", all_not_null("previous")
    )
    between_duplicates = build_transition("status", "arrived_at", F.col("copies") - 1)
    return (
        ordered.with_previous("previous")
        .select(
            "payment_id", "status", F.inline(F.array(from_previous, between_duplicates))
        )
        .filter(F.col("transitions") > 0)
        .groupBy("from_status", F.col("status").alias("to_status"))
        .agg(
            F.sum("transitions").alias("transition_count"),
            F.count_distinct("payment_id").alias("payment_count"),
            F.max("wait_ms").alias("max_wait_ms"),
        )
    )


def repeated_charges(
    payments: DataFrame, max_gap: timedelta = TEN_MINUTES
) -> DataFrame:
    """Find charges with the same customer and amount but a different ID within ``max_gap``.

    Each charge is compared only with the previous one, so a run of n yields n - 1 suspected
    duplicates.
    """
    is_charge = is_settled() & (F.col("amount") > 0)
    events = payments.filter(
        is_charge & all_not_null("payment_id", "customer_id", "settled_at")
    )
    charges = events.groupBy("payment_id", "customer_id", "amount").agg(
        F.min("settled_at").alias("settled_at")
    )
    ordered = OrderedRows(
        charges,
        ["customer_id", "amount"],
        ["settled_at", "payment_id"],
        spread_like=events,
    )
    return (
        ordered.with_previous("previous")
        .filter(F.col("settled_at") <= add_duration("previous.settled_at", max_gap))
        .select(
            *charges.columns,
            F.col("previous.payment_id").alias("previous_payment_id"),
            F.col("previous.settled_at").alias("previous_settled_at"),
        )
    )
