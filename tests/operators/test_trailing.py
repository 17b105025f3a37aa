"""Test trailing window frames on batch data."""

from __future__ import annotations

import random
from datetime import timedelta

from payflow.reports.customers import trailing_week
from payflow.schemas import TRANSACTION_EVENT
from tests.support import utc_time, multiset, collect_multiset, money, transaction

TOTAL_COLUMNS = ("abs_amount", "one_week_total_count", "one_week_total_amount")


def test_trailing_week_includes_both_bounds_and_ties(table):
    rows = [
        transaction(utc_time("00:00"), 1),
        transaction(utc_time("00:00", day=7), -2),
        transaction(utc_time("00:00", day=7), None),
        transaction(utc_time("00:00:00.000001", day=7), 4),
        transaction(utc_time("00:00", day=30), None),
        transaction(utc_time("00:00", day=7), 100, status="Pending"),
        transaction(None, 100),
    ]
    assert collect_multiset(
        trailing_week(table(TRANSACTION_EVENT, rows)), *TOTAL_COLUMNS
    ) == multiset(
        (money(1), 1, money(1)),
        (money(2), 2, money(3)),
        (None, 2, money(3)),
        (money(4), 2, money(6)),
        (None, 0, None),
    )


def test_trailing_week_matches_sql_range_frame_on_skewed_data(spark, table):
    rng = random.Random(8)
    rows = [
        transaction(
            utc_time("00:00")
            + timedelta(hours=rng.choice([200, rng.randrange(2_000)])),
            rng.choice([None, rng.randrange(-500, 500)]),
            rng.choice(["hot", "hot", None, f"c{rng.randrange(50)}"]),
        )
        for _ in range(8_000)
    ]
    transactions_df = table(TRANSACTION_EVENT, rows, files=4)
    expected_df = spark.sql(
        """
        SELECT id, customer_id, created_at, abs(amount),
               count(amount) OVER week, sum(abs(amount)) OVER week
        FROM {stored}
        WINDOW week AS (
            PARTITION BY customer_id ORDER BY unix_seconds(created_at)
            RANGE BETWEEN 604800 PRECEDING AND CURRENT ROW
        )
        """,
        stored=transactions_df,
    )
    assert collect_multiset(trailing_week(transactions_df)) == collect_multiset(
        expected_df
    )
