"""Tests for safely overwriting and merging the date partitions of a table."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from payflow.session import settings_in_force
from payflow.sinks import Change, DayTable, Fold, day_table
from payflow.sinks.commits import CommitStore
from tests.support import multiset, collect_multiset

SCHEMA = "key string, day date, n long"
MONDAY = date(2025, 9, 29)
TUESDAY = date(2025, 9, 30)


def make_day_table(spark, folder, aggregation):
    return DayTable(
        spark,
        f"{folder}/days",
        StructType.fromDDL(SCHEMA),
        "date",
        F.col("day"),
        aggregation,
    )


@pytest.fixture
def days(spark, tmp_path):
    return make_day_table(spark, tmp_path, Fold(["key", "day"], {"n": F.sum("n")}))


@pytest.fixture
def add(days, table):
    return lambda change, *rows: days.merge(table(SCHEMA, rows), change)


def test_merge_rewrites_only_affected_partitions(days, add):
    add(Change("first"), (None, MONDAY, 1), ("a", TUESDAY, 2), ("a", None, 3))
    paths_before = days.day_folders()
    add(Change("second"), (None, MONDAY, 10), ("b", MONDAY, 20), ("a", None, 30))
    assert collect_multiset(days.read()) == multiset(
        (None, MONDAY, 11), ("b", MONDAY, 20), ("a", TUESDAY, 2), ("a", None, 33)
    )
    assert collect_multiset(days.read([str(TUESDAY)])) == multiset(("a", TUESDAY, 2))
    assert days.day_folders()[str(TUESDAY)] == paths_before[str(TUESDAY)]
    assert (
        days.superseded_folders() == paths_before[str(MONDAY)] + paths_before["undated"]
    )


def test_merge_is_idempotent_after_failure_before_commit(days, add, monkeypatch):
    def fail_commit(*_):
        raise InterruptedError("a stop made up for the test")

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(CommitStore, "commit", fail_commit)
        add(Change("stream", 4), ("a", MONDAY, 1))
    assert days.read().isEmpty()
    applied = [
        add(Change("stream", batch_id), ("a", MONDAY, 1)) for batch_id in (4, 4, 3)
    ]
    assert applied == [True, False, False]
    assert collect_multiset(days.read()) == multiset(("a", MONDAY, 1))


def test_small_appends_are_compacted_without_rewriting_large_partition(
    spark, days, table
):
    days.add(
        table(SCHEMA, [(str(key), MONDAY, 1) for key in range(20_000)]),
        Change("stream", 0),
    )
    (base_path,) = days.day_folders()[str(MONDAY)]
    for batch_id in range(1, 9):
        assert days.add(table(SCHEMA, [("7", MONDAY, 10)]), Change("stream", batch_id))
    first_path, *delta_paths = days.day_folders()[str(MONDAY)]
    assert (
        first_path == base_path
        and spark.read.parquet(*delta_paths).count() == len(delta_paths) == 3
    )
    assert collect_multiset(days.read(), "n") == {(1,): 19_999, (81,): 1}


@pytest.mark.parametrize("wanted", [0, 3, 2_000])
def test_stored_keys_are_filtered_before_shuffle(spark, wanted):
    aggregation = Fold(["id"], {})
    with settings_in_force(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        matched_df = aggregation.matching(
            aggregation.hashed(spark.range(100_000)), spark.range(wanted)
        )
        assert collect_multiset(matched_df, "id") == multiset(*zip(range(wanted)))
        plan = matched_df._jdf.queryExecution().executedPlan().toString()
    plan_above_scan = plan[: plan.index("Range (0, 100000")] if wanted else ""
    assert "Exchange" not in plan_above_scan.rpartition("BroadcastHashJoin")[2]


def test_merge_can_move_key_between_partitions(spark, table, tmp_path):
    days = make_day_table(
        spark, tmp_path, Fold(["key"], {"day": F.min("day"), "n": F.sum("n")})
    )
    for batch_id, day in enumerate([TUESDAY, MONDAY]):
        batch_df = table(SCHEMA, [("a", day, 1)])
        change = Change("stream", batch_id)
        days.merge(batch_df, change, keys_can_change_day=True)
    assert collect_multiset(days.read()) == multiset(("a", MONDAY, 2))
    assert list(days.day_folders()) == [str(MONDAY)]


def test_long_running_writer_vacuums_old_versions(days, table, monkeypatch):
    monkeypatch.setattr(day_table, "KEPT_VERSIONS", 1)
    days.replace_days(table(SCHEMA, [("a", TUESDAY, 0)]))
    for value in range(4):
        previous_df = days.read()
        days.replace_days(table(SCHEMA, [("a", MONDAY, value)]))
    assert collect_multiset(days.read()) == multiset(
        ("a", TUESDAY, 0), ("a", MONDAY, 3)
    )
    assert collect_multiset(previous_df) == multiset(
        ("a", TUESDAY, 0), ("a", MONDAY, 2)
    )
    assert len(days.superseded_folders()) == 1


def test_finds_latest_commit_for_any_log_length(spark, tmp_path):
    store = CommitStore(spark, str(tmp_path))
    for version in range(10):
        assert store.latest_number() == version - 1
        store.commit(version, {})
