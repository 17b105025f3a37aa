"""Tests for streaming trailing totals and limit alerts."""

from __future__ import annotations

from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from payflow.functions.time import HOUR
from payflow.jobs import monitoring
from payflow.schemas import TRANSACTION_EVENT
from payflow.sinks import MemorySink
from payflow.sinks.commits import CommitStore
from payflow.streaming.steps import list_superseded_state
from tests.support import NO_LATENESS, utc_time, multiset, money, transaction


@pytest.fixture
def totals(stepwise):
    job = monitoring.start_trailing_week
    schema = monitoring.TRAILING_WEEK_TOTAL
    columns = ("abs_amount", "one_week_total_count", "one_week_total_amount")
    return lambda run: stepwise(job, run, TRANSACTION_EVENT, schema, *columns)


def test_buffers_rows_for_timestamp_ties_and_evicts_state_after_one_week(
    spark, totals, new_run
):
    run = new_run(lateness=NO_LATENESS)
    run_batch = totals(run)
    assert run_batch(transaction(utc_time("09:00"), 1)) == multiset()
    initial_parts = set(Path(run.step_folder, "parts").iterdir())

    watermark_event = transaction(utc_time("10:00"), 50, status="Pending")
    assert run_batch(transaction(utc_time("09:00"), -2), watermark_event) == multiset(
        (1, 2, 3), (2, 2, 3)
    )

    late_event = transaction(utc_time("09:30"), 100)
    next_week_events = [
        transaction(utc_time("09:00", day=7), 4),
        transaction(utc_time("09:00:01", day=7), 8),
    ]
    assert run_batch(late_event, *next_week_events) == multiset((4, 3, 7))
    assert not any(part.exists() for part in initial_parts)

    run.end_input(spark)
    assert run_batch() == multiset((8, 2, 12))
    assert not any(Path(run.step_folder, "parts").iterdir())


def test_expired_state_from_earlier_processes_is_listed_as_superseded(
    spark, totals, new_run, new_process
):
    run = new_run(lateness=NO_LATENESS)
    run_batch = totals(run)
    for month in range(3):
        new_process()
        run_batch(transaction(utc_time("09:00", day=30 * month), 1))
    superseded_paths = set(map(Path, list_superseded_state(spark, run.step_folder)))
    *_, latest_commit = sorted(Path(run.step_folder, "commits").glob("*.json"))
    active_paths = set(Path(run.step_folder).glob("*/[!.]*")) - superseded_paths
    assert (
        latest_commit in active_paths
        and len(active_paths) == 3
        and len(superseded_paths) == 6
    )


def test_row_at_watermark_is_late_when_not_waiting_for_ties(feed, new_run):
    source = feed(TRANSACTION_EVENT)
    run = new_run(lateness=NO_LATENESS)
    sink, late_sink = MemorySink(), MemorySink()
    job = partial(monitoring.start_trailing_week, late=late_sink, waits_for_ties=False)
    for amount, time in [(1, "09:00"), (2, "09:00"), (4, "09:00:00.001")]:
        source.deliver(transaction(utc_time(time), amount))
        assert job(source.stream(), sink, run).wait().rows_read() == 1
    assert [row.one_week_total_amount for row in sink.rows] == [1, 5]
    assert [row.abs_amount for row in late_sink.rows] == [2]


def test_out_of_order_rows_are_included_within_allowed_lateness(totals, new_run):
    run_batch = totals(new_run(lateness=HOUR))
    assert run_batch(transaction(utc_time("09:30"), 1, None)) == multiset()
    out_of_order_event = transaction(utc_time("09:00"), None, None)
    watermark_event = transaction(utc_time("11:00"), 4)
    assert run_batch(out_of_order_event, watermark_event) == multiset(
        (None, 0, None), (1, 1, 1)
    )


def test_output_is_exactly_once_after_failure_between_write_and_commit(
    totals, new_run, monkeypatch
):
    def fail_commit(*_):
        raise InterruptedError("a stop made up for the test")

    run_batch = totals(new_run(lateness=NO_LATENESS))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(CommitStore, "commit", fail_commit)
        run_batch(transaction(utc_time("09:00"), 1), transaction(utc_time("10:00"), 2))
    assert run_batch(transaction(utc_time("11:00"), 4)) == multiset(
        (1, 1, 1), (2, 2, 3)
    )


def test_alert_fires_each_time_customer_crosses_limit(spark, stepwise, new_run):
    run = new_run(lateness=NO_LATENESS)
    job = partial(monitoring.start_limit_alerts, limit=money(10))
    run_batch = stepwise(job, run, TRANSACTION_EVENT, monitoring.LIMIT_ALERT)
    assert (
        run_batch(transaction(utc_time("09:00"), 10), transaction(utc_time("10:00"), 1))
        == multiset()
    )
    run.end_input(spark)
    already_over_limit = transaction(utc_time("11:00"), 5)
    second_breach = transaction(utc_time("09:30", day=7), 3)
    assert run_batch(
        transaction(utc_time("10:00"), -2), already_over_limit, second_breach
    ) == multiset(
        ("ann", utc_time("10:00"), 3, 13, 3),
        ("ann", utc_time("09:30", day=7), 3, 11, 4),
    )
