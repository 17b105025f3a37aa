"""Tests for streams with per-ID state: first settlements, settlement pairs and overdue alerts."""

from __future__ import annotations

import pytest

from payflow.schemas import PAYMENT_EVENT, TRANSACTION_EVENT
from payflow.session import create_empty_df
from payflow.streaming.deadlines import OVERDUE_ALERT, start_overdue_alerts
from payflow.streaming.first_rows import first_settlements, settlement_pairs
from tests.support import utc_time, multiset, make_payment, transaction


@pytest.fixture
def updates(spark, stepwise, new_run):
    def make_runner(query, schema, *columns):
        def start_job(stream, sink, run):
            return run.start(query(stream), sink, mode="update")

        return stepwise(
            start_job,
            new_run(),
            schema,
            query(create_empty_df(spark, schema)).schema,
            *columns,
        )

    return make_runner


def report(id, status, clock, amount=1, customer="ann"):
    return transaction(utc_time(clock), amount, customer, id=id, status=status)


def test_payment_deduplication_keeps_first_settlement(updates):
    run_batch = updates(first_settlements, PAYMENT_EVENT, "amount", "settled_at")
    tied_arrivals = [
        make_payment(time, None, arrived_at=utc_time("10:00"))
        for time in (None, utc_time("09:05"))
    ]
    assert run_batch(
        *tied_arrivals, make_payment(utc_time("08:00"), None, status="Pending")
    ) == multiset((None, utc_time("09:05")))
    a_month_later = utc_time("09:00", day=30)
    assert run_batch(
        make_payment(a_month_later, None), make_payment(a_month_later, 2)
    ) == multiset((2, a_month_later))


def test_pending_and_settled_events_are_paired_once_in_either_order(updates):
    run_batch = updates(settlement_pairs, TRANSACTION_EVENT, "id", "amount_change")
    assert (
        run_batch(
            report("a", "Pending", "09:00", 5), report("b", "Settled", "09:00", 5)
        )
        == multiset()
    )
    counterpart_events = [
        report("a", "Settled", "10:00", None),
        report("a", "Settled", "10:00", 7),
        report("b", "Pending", "10:00", None),
        report(None, "Pending", "10:00"),
        report(None, "Settled", "10:00"),
    ]
    assert run_batch(*counterpart_events) == multiset(("a", 2), ("b", None))
    assert (
        run_batch(report("a", "Settled", "11:00"), report("b", "Pending", "11:00"))
        == multiset()
    )


def test_overdue_alert_fires_once_when_any_event_advances_time_past_deadline(
    stepwise, new_run
):
    run_batch = stepwise(
        start_overdue_alerts, new_run(), TRANSACTION_EVENT, OVERDUE_ALERT, "id"
    )
    ids = ("silent", "resent", "just_in_time", "too_late", "answered_before")
    pending = [report(id, "Pending", "09:00") for id in ids]
    assert (
        run_batch(report("answered_before", "Failed", "01:00"), *pending) == multiset()
    )

    at_deadline = [
        report("resent", "Pending", "09:59"),
        report("just_in_time", "Failed", "10:00"),
    ]
    assert run_batch(*at_deadline) == multiset()

    past_deadline = [
        report("too_late", "Settled", "10:00:01"),
        report("new", "Pending", "10:30"),
    ]
    assert run_batch(*past_deadline) == multiset(
        ("silent",), ("resent",), ("too_late",)
    )

    after_alerts = [report("resent", "Pending", "11:00"), report(None, None, "11:31")]
    assert run_batch(*after_alerts) == multiset(("new",))
