"""Tests for daily windows that close on the slowest partition's watermark."""

from __future__ import annotations

import itertools
import random
from collections import Counter
from functools import partial
from operator import itemgetter

import pytest

from payflow.functions.time import SECOND
from payflow.schemas import MESSAGE
from payflow.sinks import MemorySink
from payflow.streaming.partition_clock import (
    CLOSED_DAY,
    PartitionClock,
    start_partition_aware_daily_totals,
)
from tests.support import utc_time, multiset, make_transaction_message, midnight

START = utc_time("00:00", day=30)


def arrival(second, partition, day, amount=1):
    # day=None produces a synthetic malformed message that is not valid JSON.
    value = (
        "prose"
        if day is None
        else make_transaction_message(utc_time("12:00", day), amount)
    )
    return {
        "partition_id": partition,
        "arrived_at": START + second * SECOND,
        "msg_value": value,
    }


@pytest.fixture
def run(new_run):
    return new_run()


@pytest.fixture
def days(stepwise, run):
    def make_runner(**job_options):
        job = partial(start_partition_aware_daily_totals, **job_options)
        return stepwise(
            job, run, MESSAGE, CLOSED_DAY, "window_start", "total_amount", "closed_at"
        )

    return make_runner


def test_lagging_partition_keeps_window_open_until_idle(spark, days, run):
    run_batch = days(late=(late_sink := MemorySink()))
    leading = [
        arrival(second, partition=0, day=1, amount=10)
        for second in (2, 5, 10, 15, 20, 21)
    ]
    lagging = [arrival(second, partition=1, day=0) for second in (1, 6, 11, 22)]

    assert run_batch(*leading[:5], *lagging[:3]) == multiset()
    assert run_batch(leading[5]) == multiset((midnight(0), 3, START + 16 * SECOND))
    run.end_input(spark)
    assert run_batch(lagging[3]) == multiset((midnight(1), 60, None))
    assert [(row.partition_id, row.amount) for row in late_sink.rows] == [(1, 1)]


def test_idle_timeout_requires_gap_over_five_seconds_at_any_start_offset(
    spark, days, run
):
    cases = [
        (start_offset, gap)
        for start_offset in (0, 0.05, 2.5, 4.95)
        for gap in (4.9, 5, 5.1)
    ]
    rows = []
    for day, (start_offset, gap) in enumerate(cases):
        gap_start = 100 * day + start_offset
        rows += [
            arrival(gap_start - 3, 1, day),
            arrival(gap_start, 1, None),
            arrival(gap_start, 0, day + 1, 0),
        ]
        rows += [arrival(gap_start + gap, 1, day)]
    run.end_input(spark)
    totals = {start: total for start, total, _ in days()(*rows)}
    for day, (_, gap) in enumerate(cases):
        assert totals[midnight(day)] == (2 if gap <= 5 else 1)


@pytest.mark.parametrize(
    ("read_at_first", "batches_later"),
    [(2, 1), (0, 1), (2, 2)],
    ids=["part", "unseen", "later"],
)
def test_backlog_read_in_later_batch_loses_no_rows(
    spark, days, run, read_at_first, batches_later
):
    run_batch = days(clock=PartitionClock(backlog_batches=batches_later))
    leading = [
        arrival(second, partition=0, day=1, amount=10) for second in range(1, 40, 4)
    ]
    lagging = [arrival(second, partition=1, day=0) for second in range(0, 20, 4)]
    emitted = run_batch(*leading, *lagging[:read_at_first])
    for _ in range(batches_later - 1):
        emitted += run_batch(arrival(40, partition=0, day=None))
    run.end_input(spark)
    emitted += run_batch(*lagging[read_at_first:])
    assert emitted == multiset(
        (midnight(0), 5, START + 21 * SECOND), (midnight(1), 100, None)
    )


@pytest.mark.parametrize("read_at_first", [2, 0], ids=["part", "unseen"])
def test_unbounded_backlog_wait_keeps_window_open_until_backlog_is_read(
    days, read_at_first
):
    run_batch = days(clock=PartitionClock(backlog_batches=None, partitions=2))
    leading = [arrival(second, partition=0, day=1) for second in range(1, 40, 4)]
    lagging = [arrival(second, partition=1, day=0) for second in range(0, 20, 4)]
    assert run_batch(*leading[:8], *lagging[:read_at_first]) == multiset()
    assert run_batch(leading[8]) + run_batch(leading[9]) == multiset()
    emitted = run_batch(*lagging[read_at_first:], arrival(38, partition=1, day=1))
    assert emitted == multiset((midnight(0), 5, START + 21 * SECOND))


def test_unbounded_backlog_wait_requires_partition_count():
    with pytest.raises(ValueError, match="number of partitions"):
        PartitionClock(backlog_batches=None)


def test_window_closes_immediately_when_all_partitions_have_passed_it(days):
    rows = [
        arrival(*row) for row in [(0, 0, 0), (1, 1, 1), (2, 0, 1), (3, 1, 1), (3, 0, 1)]
    ]
    run_batch = days(clock=PartitionClock(partitions=2))
    assert run_batch(*rows) == multiset((midnight(0), 1, START + 2 * SECOND))


def count_on_time_rows_sequentially(messages):
    """Return the on-time row count per day, given messages as ``(second, partition, day)``."""
    partition_watermarks = {}
    last_arrival = {}
    watermark = -1
    counts = Counter()
    for now, arrivals in itertools.groupby(
        sorted(messages, key=itemgetter(0)), itemgetter(0)
    ):
        active_watermarks = [
            day
            for partition, day in partition_watermarks.items()
            if now - last_arrival[partition] <= 5
        ]
        watermark = max(
            watermark,
            min(
                active_watermarks,
                default=max(partition_watermarks.values(), default=-1),
            ),
        )
        for _, partition, day in arrivals:
            last_arrival[partition] = now
            if day is not None:
                counts[day] += day >= watermark
                partition_watermarks[partition] = max(
                    day, partition_watermarks.get(partition, day)
                )
    return +counts


@pytest.mark.parametrize("count", [250, 900], ids=["sparse", "busy"])
def test_uneven_batches_match_sequential_processing(spark, days, run, count):
    rng = random.Random(count)
    batch_bounds = [
        [0, rng.randrange(100, 300), rng.randrange(300, 500), 601] for _ in range(4)
    ]
    messages = []
    for second in (rng.randrange(1200) / 2 for _ in range(count)):
        day = int(second + rng.randrange(15)) // 12
        messages.append((second, rng.randrange(4), day if rng.random() < 0.9 else None))

    run_batch, emitted = days(), Counter()
    for batch in range(3):
        if batch == 2:
            run.end_input(spark)
        batch_messages = [
            msg
            for msg in messages
            if batch_bounds[msg[1]][batch] <= msg[0] < batch_bounds[msg[1]][batch + 1]
        ]
        emitted += run_batch(*itertools.starmap(arrival, batch_messages))
    expected = {
        midnight(day): row_count
        for day, row_count in count_on_time_rows_sequentially(messages).items()
    }
    assert sorted((start, total) for start, total, _ in emitted) == sorted(
        expected.items()
    )
