"""Tests for running counts per customer, emitted as updated values and as a changelog."""

from __future__ import annotations

from pathlib import Path

from payflow.jobs.monitoring import start_running_counts
from payflow.schemas import CUSTOMER_COUNT, TRANSACTION_EVENT
from payflow.streaming.changelog import COUNT_CHANGE, start_count_changelog
from tests.support import utc_time, multiset, transaction


def make_customer_transactions(*customers, clock="09:00"):
    return [
        transaction(utc_time(clock), customer_id=customer) for customer in customers
    ]


def test_only_changed_counts_are_emitted(stepwise, new_run):
    run_batch = stepwise(
        start_running_counts, new_run(), TRANSACTION_EVENT, CUSTOMER_COUNT
    )
    assert run_batch(*make_customer_transactions("ann", "ann", None)) == multiset(
        ("ann", 2), (None, 1)
    )
    assert run_batch(*make_customer_transactions(None, "Ann")) == multiset(
        (None, 2), ("Ann", 1)
    )


def test_changelog_retracts_previous_count_before_update(stepwise, new_run):
    run_batch = stepwise(
        start_count_changelog, new_run(), TRANSACTION_EVENT, COUNT_CHANGE
    )
    assert run_batch(*make_customer_transactions("ann", None, None)) == multiset(
        ("ann", "+I", 1, utc_time("09:00")), (None, "+I", 2, utc_time("09:00"))
    )
    assert run_batch() == multiset()
    assert run_batch(*make_customer_transactions(None, clock="10:00")) == multiset(
        (None, "-U", 2, utc_time("10:00")), (None, "+U", 3, utc_time("10:00"))
    )


def test_small_batch_writes_state_only_for_updated_customers(spark, stepwise, new_run):
    run = new_run()
    run_batch = stepwise(
        start_count_changelog, run, TRANSACTION_EVENT, COUNT_CHANGE, "total_count"
    )
    run_batch(*make_customer_transactions(*map(str, range(5_000))))
    (initial_part,) = Path(run.step_folder, "parts").iterdir()
    for count in range(1, 8):
        assert run_batch(*make_customer_transactions("7")) == multiset(
            (count,), (count + 1,)
        )
    new_parts = [
        str(part) for part in initial_part.parent.iterdir() if part != initial_part
    ]
    assert initial_part.exists() and spark.read.parquet(*new_parts).count() == 2
