"""Tests for synthetic transaction generation and table replay."""

from __future__ import annotations

import uuid
from datetime import timedelta

from payflow.session import settings_in_force
from payflow.sources.generator import generate_transactions
from payflow.sources.replay import Replay
from tests.support import utc_time, collect_rows

NOW = utc_time("12:00")


def test_generates_pending_then_settled_event_per_transaction(spark):
    rows = generate_transactions(spark, 1_000, now=NOW).toArrow().to_pylist()
    assert len(rows) == 2 * len({row["id"] for row in rows}) == 2_000
    assert {row["customer_id"] for row in rows} == {
        f"customer-{n}" for n in range(1, 26)
    }
    assert [row["created_at"] for row in rows] == sorted(
        row["created_at"] for row in rows
    )
    for pending, settled in zip(rows[::2], rows[1::2]):
        assert pending == settled | {"status": "Pending", "settled_at": None}
        assert (settled["status"], settled["currency"]) == ("Settled", "GBP")
        assert uuid.UUID(settled["id"]).version == 4
        assert 2.5 <= settled["amount"] == float(f"{settled['amount']:.2f}") <= 500
        assert timedelta(days=1) <= NOW - settled["created_at"] < timedelta(days=30)
        assert (
            60
            <= (settled["settled_at"] - settled["created_at"]).total_seconds()
            < 3_600
        )


def test_generator_is_deterministic_per_seed_regardless_of_parallelism(spark):
    def generate_rows(seed):
        return collect_rows(generate_transactions(spark, 50, seed=seed, now=NOW))

    with settings_in_force(spark, {"spark.sql.leafNodeDefaultParallelism": "3"}):
        three_partition_rows = generate_rows(1)
    assert generate_rows(1) == three_partition_rows != generate_rows(2)


def read_replay_batches(replay):
    with replay:
        batch_dfs = [
            replay.spark.read.parquet(replay.path(name)) for name in replay.names
        ]
        return [
            sorted(n for (n,) in collect_rows(batch_df, "n")) for batch_df in batch_dfs
        ]


def test_weekly_batches_start_on_monday_utc(table):
    timestamps = [
        utc_time("23:59:59", day=4),
        utc_time("00:00", day=5),
        utc_time("00:00", day=-2),
        utc_time("09:00", day=30),
    ]
    df = table("n long, arrived_at timestamp", enumerate(timestamps))
    assert read_replay_batches(Replay.weekly(df)) == [[0, 2], [1], [3]]


def test_rows_with_equal_timestamps_stay_in_same_batch(table):
    timestamps = [
        None,
        *[utc_time("09:00")] * 3,
        utc_time("10:00"),
        utc_time("11:00"),
        utc_time("12:00"),
    ]
    df = table("n long, arrived_at timestamp", enumerate(timestamps))
    assert read_replay_batches(Replay.in_order_of(df)) == [[0, 1, 2, 3], [4], [5, 6]]
