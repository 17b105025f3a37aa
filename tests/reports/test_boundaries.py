"""Boundary tests for each report's rules, using inputs small enough to verify by hand."""

from __future__ import annotations

from payflow.reports import lateness, lifecycle, topics, volume
from payflow.schemas import MESSAGE, PAYMENT_EVENT, TRANSACTION_EVENT
from tests.support import (
    utc_time,
    multiset,
    collect_multiset,
    make_payment,
    collect_rows,
    transaction,
)


def test_watermark_uses_only_strictly_earlier_arrivals(table):
    payments = table(
        PAYMENT_EVENT,
        [
            make_payment(
                utc_time("09:10:05"), status="Pending", arrived_at=utc_time("10:00")
            ),
            make_payment(utc_time("09:01"), 2, arrived_at=utc_time("10:00")),
            make_payment(utc_time("09:02"), -4, arrived_at=utc_time("10:00:00.000001")),
            make_payment(utc_time("09:10"), 8, arrived_at=utc_time("11:00")),
        ],
    )
    assert collect_rows(
        lateness.dropped_payments(payments), "amount", "watermark_at"
    ) == [(-4, utc_time("09:10:05"))]
    assert collect_rows(lateness.volume_corrections(payments)) == [
        ("ann", utc_time("09:00"), 2, 1, -2, 2)
    ]
    costs = lateness.delay_costs(
        payments, table(TRANSACTION_EVENT, []), delay_seconds=[5, 6]
    )
    assert collect_multiset(costs.filter("feed = 'payments'").drop("feed")) == multiset(
        (5, 3, 1, 4), (6, 3, 0, 0)
    )


def test_spike_threshold_is_exclusive_and_lookback_is_168_hours(table):
    def collect_spikes(time_of_day, amount):
        rows = [
            make_payment(utc_time("09:00"), 1),
            make_payment(utc_time("10:00"), 2),
            make_payment(utc_time(time_of_day, day=7), amount),
        ]
        windows = volume.customer_volume(table(PAYMENT_EVENT, rows))
        spikes = volume.detect_spikes(windows, factor=4, min_history_windows=2)
        return collect_rows(spikes, "history_windows", "history_amount")

    assert collect_spikes("09:00", "6.01") == [(2, 3)]
    assert collect_spikes("09:00", "6.00") == collect_spikes("09:10", "999") == []


def test_repeated_charge_requires_new_id_within_ten_minutes(table):
    charges = [("1", "09:00"), ("1", "09:05"), ("2", "09:10"), ("3", "09:20:00.001")]
    payments = table(
        PAYMENT_EVENT,
        [make_payment(utc_time(time), payment_id=id) for id, time in charges],
    )
    repeated = lifecycle.repeated_charges(payments)
    assert collect_rows(
        repeated, "payment_id", "previous_payment_id", "previous_settled_at"
    ) == [("2", "1", utc_time("09:00"))]


def test_audit_reports_each_rule_violation(table):
    def make_lifecycle_events(id, **outcome_overrides):
        outcome = (
            transaction(utc_time("09:00"), id=id, settled_at=utc_time("09:00"))
            | outcome_overrides
        )
        return [
            transaction(utc_time("09:00"), id=id, status="Pending"),
            outcome,
            outcome,
        ]

    rows = [
        *make_lifecycle_events("sound"),
        *make_lifecycle_events("early", settled_at=utc_time("08:59")),
        *make_lifecycle_events("vague", currency=None),
        *make_lifecycle_events("changed", currency="gbp"),
        *make_lifecycle_events("reversed", status="Reversed"),
        *make_lifecycle_events("undecided")[1:],
        transaction(utc_time("09:00"), id="undecided", status="Failed"),
    ]
    assert collect_multiset(
        lifecycle.audit(table(TRANSACTION_EVENT, rows)), "id", "issue"
    ) == multiset(
        ("early", "bad_settled_at"),
        ("vague", "missing_field"),
        ("changed", "twins_differ"),
        ("reversed", "unknown_status"),
        ("reversed", "no_outcome"),
        ("undecided", "no_pending"),
        ("undecided", "two_outcomes"),
    )


def test_idle_gap_is_counted_on_its_end_date(table):
    arrivals = [
        utc_time("23:59:50"),
        utc_time("23:59:55"),
        utc_time("00:00:00.001", day=1),
    ]
    messages = table(
        MESSAGE, [(0, 10 * n, time, None, "é") for n, time in enumerate(arrivals)]
    )
    health = topics.partition_health({"payments": messages}).orderBy("arrival_date")
    assert collect_rows(
        health, "value_bytes", "last_offset", "top_key_count", "idle_count"
    ) == [
        (4, 10, 0, 0),
        (2, 20, 0, 1),
    ]
