"""Tests that sketch estimates match exact results within their stated error bounds."""

from __future__ import annotations

import bisect

import pytest

from payflow.plans.estimates import queries
from payflow.reports.sketches import (
    active_customers,
    daily_customer_sketches,
    heavy_hitter_customers,
)
from payflow.schemas import PAYMENT_EVENT
from tests.support import (
    utc_time,
    multiset,
    collect_multiset,
    midnight,
    make_payment,
    collect_rows,
    connect_duckdb,
)


@pytest.fixture
def exact(odd_data):
    with connect_duckdb(odd_data) as connection:
        yield lambda statement: connection.sql(statement).fetchall()


def is_quantile(value, sorted_values, probability, tolerance):
    left_rank = bisect.bisect_left(sorted_values, value)
    right_rank = bisect.bisect(sorted_values, value)
    min_rank, max_rank = (
        (probability + sign * tolerance) * len(sorted_values) for sign in (-1, 1)
    )
    return left_rank < right_rank and left_rank <= max_rank and right_rank >= min_rank


def test_weekly_active_customers_merges_daily_sketches(table):
    activity = [(0, "ann"), (0, ""), (0, None), (6, "ann"), (6, "bob"), (7, "cy")]
    payments_df = table(
        PAYMENT_EVENT,
        [
            make_payment(utc_time("09:00", day), 1, customer_id)
            for day, customer_id in activity
        ],
    )
    assert collect_multiset(
        active_customers(daily_customer_sketches(payments_df))
    ) == multiset(
        (midnight(0).date(), 2, 2, 2),
        (midnight(6).date(), 2, 2, 3),
        (midnight(7).date(), 1, 1, 3),
    )


def test_active_customer_estimates_are_within_five_percent(spark, odd_data, exact):
    customers_by_day = dict(exact("""
            SELECT settled_at::DATE, list(customer_id) FROM payment_events
            WHERE status = 'Settled' AND settled_at IS NOT NULL AND customer_id IS NOT NULL
            GROUP BY ALL
        """))
    estimates = collect_rows(queries.approx_active_customers(spark, str(odd_data)))
    assert {row[:2] for row in estimates} == {
        (day, len(ids)) for day, ids in customers_by_day.items()
    }
    for day, _, daily_estimate, weekly_estimate in estimates:
        weekly_customers = {
            id
            for other_day, ids in customers_by_day.items()
            if 0 <= (day - other_day).days < 7
            for id in ids
        }
        assert daily_estimate == pytest.approx(
            len(set(customers_by_day[day])), rel=0.05
        )
        assert weekly_estimate == pytest.approx(len(weekly_customers), rel=0.05)


def test_amount_quantile_rank_error_is_within_half_percent(spark, odd_data, exact):
    groups = exact("""
        SELECT currency, created_at::DATE, list_sort(list(abs(amount))) FROM transaction_events
        WHERE status = 'Settled' AND created_at IS NOT NULL AND amount IS NOT NULL
        GROUP BY ALL
    """)
    result_df = queries.approx_amount_quantiles(spark, str(odd_data))
    estimates = {row[:2]: row[2:] for row in collect_rows(result_df)}
    assert len(estimates) == len(groups)
    for currency, day, amounts in groups:
        count, *quantiles = estimates[currency, day]
        assert count == len(amounts)
        assert all(
            is_quantile(q, amounts, p, 0.005)
            for q, p in zip(quantiles, (0.5, 0.9, 0.99))
        )


def test_streaming_delay_quantile_rank_error_is_within_one_percent(
    spark, odd_data, exact
):
    hourly_delays = exact("""
        SELECT date_trunc('hour', settled_at),
               list_sort(list((epoch_us(settled_at) - epoch_us(created_at)) // 1000))
        FROM transaction_events
        WHERE status = 'Settled' AND settled_at >= created_at
        GROUP BY ALL
    """)
    result_df = queries.approx_settlement_delay_stream(spark, str(odd_data))
    estimates = {hour: stats for hour, *stats in collect_rows(result_df)}
    assert len(estimates) == len(hourly_delays)
    for hour, delays in hourly_delays:
        count, *quantiles = estimates[hour]
        assert count == len(delays)
        assert all(
            is_quantile(q, delays, p, 0.01) for q, p in zip(quantiles, (0.5, 0.95))
        )


def test_finds_all_heavy_hitters_and_excludes_infrequent_customers(
    spark, odd_data, exact
):
    counts = dict(
        exact("SELECT customer_id, count(*) FROM transaction_events GROUP BY ALL")
    )
    del counts[None]
    total = sum(counts.values())
    heavy_hitters = collect_rows(queries.approx_heavy_customers(spark, str(odd_data)))
    assert {row[0] for row in heavy_hitters} >= {
        id for id, n in counts.items() if n >= 0.005 * total
    }
    for customer_id, estimate, total_rows in heavy_hitters:
        assert total_rows == total and counts[customer_id] >= 0.004 * total
        assert estimate == pytest.approx(counts[customer_id], abs=0.001 * total)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    customer_expr = "CASE WHEN id % 200 = 0 THEN 'heavy' WHEN id % 260 = 1 THEN 'light' ELSE hex(id) END"
    df = spark.range(400_000).selectExpr(f"{customer_expr} AS customer_id")
    assert collect_rows(heavy_hitter_customers(df)) == [
        ("heavy", pytest.approx(2_000, abs=400), 400_000)
    ]
