"""Test reports against hand-computed results for ties, nulls and boundary values."""

from __future__ import annotations

from datetime import timedelta

import pytest

from payflow.plans.catalog import all_plans
from payflow.reports.customers import activity_in_both_feeds
from payflow.schemas import PAYMENT_EVENT, TRANSACTION_EVENT
from payflow.sinks import FileSink
from tests.support import (
    NO_LATENESS,
    utc_time,
    multiset,
    collect_multiset,
    midnight,
    make_payment,
    transaction,
)

END_OF_DAY = "23:59:59.999999"


def date(day):
    return midnight(day).date()


@pytest.fixture
def result(spark, feed, tmp_path):
    """Return a function that loads the given rows into both event tables and runs a plan."""

    def run_plan(name, rows):
        for table, schema in [
            ("payment", PAYMENT_EVENT),
            ("transaction", TRANSACTION_EVENT),
        ]:
            (tmp_path / f"{table}_events.parquet").symlink_to(
                feed(schema).deliver(*rows)
            )
        return collect_multiset(all_plans()[name](spark, str(tmp_path)))

    return run_plan


def test_daily_outcomes_count_each_transaction_once_on_earliest_day(result):
    rows = [
        transaction(utc_time(END_OF_DAY), 3, id="a", status="Failed"),
        transaction(utc_time("00:00", day=1), -5, id="a"),
        *[transaction(utc_time("09:00"), None, id="b", status="Failed")] * 2,
        transaction(utc_time("00:00", day=1), 7, id="c", status="settled"),
        transaction(None, 9, id="d"),
        transaction(utc_time("09:00"), 9, id=None),
    ]
    expected = multiset((date(0), 1, 1, 0, 5, 0, 0), (date(1), 0, 0, 1, 0, 0, 7))
    assert result("daily_outcomes", rows) == expected


def test_exposure_spans_first_pending_event_to_first_outcome(result):
    events = [("a", "Pending", "09:59:59", 4), ("a", "Pending", "10:30", -6)]
    events += [("a", "Failed", "12:00", 99), ("a", "Settled", "13:00", 99)]
    events += [("b", "Pending", "09:00", None), (None, "Pending", "08:00", 1)]
    events += [("c", "Pending", "11:00", 1), ("c", "Settled", "11:00", 1)]
    events += [("d", "Pending", "12:01", 2), ("d", "Settled", "12:02", 2)]
    rows = [
        transaction(utc_time(time), amount, id=id, status=status)
        for id, status, time, amount in events
    ]
    expected = multiset(
        (utc_time("09:00"), 2, 0, 2, 6), (utc_time("12:00"), 1, 2, 1, 0)
    )
    assert result("pending_exposure", rows) == expected


def test_transitions_break_timestamp_ties_by_status_nulls_last(result):
    events = [
        ("1", None, "09:00"),
        ("1", "Settled", "09:00"),
        ("1", "Pending", "09:00"),
    ]
    events += [("2", "Pending", "09:00"), *[("2", "Settled", "09:00:01.999999")] * 3]
    events += [
        (None, "Pending", "09:00"),
        (None, "Failed", "09:01"),
        ("3", "Failed", "09:00"),
    ]
    rows = [
        make_payment(utc_time(time), payment_id=id, status=status)
        for id, status, time in events
    ]
    assert result("payment_status_transitions", rows) == multiset(
        ("Pending", "Settled", 2, 2, 1_999),
        ("Settled", "Settled", 2, 1, 0),
        ("Settled", None, 1, 1, 0),
    )


def test_settlement_delay_uses_first_settlement_per_transaction(result):
    settlements = [
        ("a", "09:00"),
        ("a", "12:00"),
        ("b", "09:00:00.001999"),
        ("c", "10:00"),
    ]
    settlements += [("d", "10:00:00.001"), ("e", "08:59"), (None, "11:00")]
    rows = [
        transaction(utc_time("09:00"), id=id, settled_at=utc_time(time))
        for id, time in settlements
    ]
    expected = multiset((date(0), 4, 1, 3_600_001, 3_600_001, 3_600_001, 1))
    assert result("settlement_delay_daily", rows) == expected


def test_statement_deduplicates_resends_and_tracks_balance_per_currency(result):
    def make_settlement(day, amount, **overrides):
        return transaction(
            utc_time("09:00"), amount, settled_at=utc_time("00:00", day), **overrides
        )

    rows = [
        make_settlement(0, 10, id=None),
        make_settlement(0, 10, id=None),
        make_settlement(0, 10),
        make_settlement(0, None),
    ]
    rows += [
        make_settlement(2, -25),
        make_settlement(2, 3, currency=None),
        make_settlement(2, 9, customer_id=None),
    ]
    assert result("customer_daily_statement", rows) == multiset(
        ("ann", "GBP", date(0), 3, 20, 0, 20),
        ("ann", "GBP", date(2), 1, 0, 25, -5),
        ("ann", None, date(2), 1, 3, 0, 3),
    )


def test_week_snapshots_cover_seven_days_and_stop_at_latest_day(result):
    rows = [transaction(utc_time(END_OF_DAY), -2)] * 2 + [
        transaction(utc_time("00:00", day=6), 5)
    ]
    rows += [
        transaction(utc_time("09:00", 7), None, None),
        transaction(utc_time("09:00", 9), status="Failed"),
    ]
    assert result("customer_week_snapshots", rows) == multiset(
        *(("ann", date(day), 2, 4, 1) for day in range(6)),
        ("ann", date(6), 3, 9, 2),
        ("ann", date(7), 1, 5, 1),
        (None, date(7), 0, None, 1),
    )


def test_null_currency_is_distinguished_from_subtotal(result):
    rows = [
        transaction(utc_time("09:00"), -2),
        transaction(utc_time("09:00"), 3, status=None),
    ]
    rows += [transaction(utc_time("09:00"), None, currency=None), transaction(None, 9)]
    levels = [
        ("currency_status", "GBP", "Settled", 2, 1),
        ("currency_status", "GBP", None, 3, 1),
        ("currency_status", None, "Settled", None, 0),
        ("currency", "GBP", None, 5, 2),
        ("currency", None, None, None, 0),
        ("status", None, "Settled", 2, 1),
        ("status", None, None, 3, 1),
        ("day", None, None, 5, 2),
    ]
    expected = multiset(*((date(0), *level) for level in levels))
    assert result("daily_totals_by_currency_status", rows) == expected


def test_rollup_starts_weeks_on_monday_and_allows_negative_peaks(result):
    sunday, monday = 4, 5
    rows = [
        make_payment(utc_time("23:00", sunday), 3),
        make_payment(utc_time("23:09:59", sunday), 4),
    ]
    rows += [
        make_payment(utc_time(END_OF_DAY, sunday), None),
        make_payment(utc_time("00:00", monday), -2),
    ]
    starts = {
        "hour": utc_time("23:00", sunday),
        "day": utc_time("00:00", sunday),
        "week": utc_time("00:00", -2),
    }
    assert result("volume_rollup", rows) == multiset(
        *(("ann", grain, start, 7, 3, 2, 7) for grain, start in starts.items()),
        *(("ann", grain, utc_time("00:00", monday), -2, 1, 1, -2) for grain in starts),
    )


def test_top_customers_break_ties_by_byte_order_and_daily_total_includes_unranked(
    result,
):
    tied_customers = [*"BCDEFGab", "\uffff", "😀"]
    rows = [
        make_payment(utc_time("09:00"), 5, customer)
        for customer in reversed(tied_customers)
    ]
    rows += [make_payment(utc_time("09:00"), amount, "top") for amount in (6, None)]
    rows += [
        make_payment(utc_time("09:00"), -1, "refunded"),
        make_payment(utc_time("09:00"), 99, None),
    ]
    assert result("top_customers_daily", rows) == multiset(
        (date(0), 1, "top", 6, 2, 55),
        *(
            (date(0), rank, customer, 5, 1, 55)
            for rank, customer in enumerate(tied_customers[:9], 2)
        ),
    )


def test_window_details_use_lower_median_and_sort_null_ids_first(result):
    payments = [
        ("09:00", "b", 4),
        ("09:00", None, -1),
        ("09:09", "a", 9),
        ("09:09", "b", 2),
    ]
    payments += [("09:05", "z", None), ("09:10", "c", None)]
    rows = [
        make_payment(utc_time(time), amount, None, payment_id=id)
        for time, id, amount in payments
    ]
    assert result("payment_window_details", rows) == multiset(
        (None, utc_time("09:00"), utc_time("09:10"), 5, 3, 2, 9, None, "b"),
        (None, utc_time("09:10"), utc_time("09:20"), 1, 1, None, None, "c", "c"),
    )


def test_changelog_updates_customer_count_for_every_row(result):
    rows = [
        transaction(utc_time(time), customer_id=None)
        for time in ("10:00", "09:00", "10:00")
    ]
    assert result(
        "customer_count_changelog", [*rows, transaction(utc_time("11:00"))]
    ) == multiset(
        ("ann", "+I", 1, utc_time("11:00")),
        (None, "+I", 1, utc_time("09:00")),
        *(
            (None, kind, n, utc_time("10:00"))
            for kind, n in [("-U", 1), ("+U", 2), ("-U", 2), ("+U", 3)]
        ),
    )


@pytest.mark.parametrize("lateness", [None, NO_LATENESS])
def test_activity_tolerates_weeks_of_lag_between_feeds_across_restart(
    spark, feed, new_run, tmp_path, lateness
):
    payments = feed(PAYMENT_EVENT)
    transactions = feed(TRANSACTION_EVENT)
    run = new_run(lateness=lateness)
    daily_activity = activity_in_both_feeds(
        payments.stream(), transactions.stream(), run.clock
    )
    sink = FileSink(str(tmp_path / "days"), daily_activity.schema)

    def make_settlement(time, amount):
        return transaction(time - timedelta(days=1), amount, settled_at=time)

    payments.deliver(
        make_payment(utc_time("09:00"), 1),
        make_payment(utc_time("09:00"), None),
        make_payment(utc_time("09:00", 21)),
    )
    transactions.deliver(make_settlement(utc_time("08:00"), -4))
    run.start(daily_activity, sink).wait()
    transactions.deliver(
        make_settlement(utc_time(END_OF_DAY), 2),
        make_settlement(utc_time("00:00", day=1), 8),
    )
    run.finish(spark, lambda: run.start(daily_activity, sink))
    assert collect_multiset(sink.read(spark)) == multiset(
        ("ann", date(0), 2, 1, 2, -2),
        ("ann", date(1), 0, 0, 1, 8),
        ("ann", date(21), 1, 1, 0, 0),
    )
