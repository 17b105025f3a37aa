"""Tests for merging status events into each transaction's current state."""

from __future__ import annotations

import pytest

from payflow.jobs.state import merge_transaction_states, state_table
from payflow.schemas import TRANSACTION_EVENT
from tests.support import utc_time, multiset, collect_multiset, money, transaction

INPUT_BATCHES = {
    "week/1": [
        transaction(utc_time("09:00"), 1, id="a", status="Pending"),
        transaction(utc_time("09:00"), 1, id="b", status="Failed"),
        transaction(utc_time("09:00"), 1, id=None),
    ],
    "week/2": [
        transaction(utc_time("09:00", day=7), None, id="a"),
        transaction(utc_time("09:00", day=7), 2, id="a"),
        transaction(utc_time("09:00", day=8), 3, id="b", status="Pending"),
    ],
}


@pytest.mark.parametrize(
    "names", [["week/1", "week/2"], ["week/2", "week/1", "week/2"]]
)
def test_terminal_status_takes_precedence_regardless_of_batch_order(
    spark, table, tmp_path, names
):
    table_path = str(tmp_path / "states")
    quarantine_path = str(tmp_path / "quarantine")
    for batch_name in names:
        merge_transaction_states(
            table(TRANSACTION_EVENT, INPUT_BATCHES[batch_name]),
            batch_name,
            table_path,
            quarantine_path,
        )
    states_df = state_table(spark, table_path).read()
    assert collect_multiset(
        states_df, "id", "status", "amount", "arrived_at", "first_arrived_at"
    ) == multiset(
        ("a", "Settled", money(2), utc_time("09:00", day=7), utc_time("09:00")),
        ("b", "Failed", money(1), utc_time("09:00"), utc_time("09:00")),
    )
    assert spark.read.parquet(quarantine_path).count() == 1
