"""Test tumbling, sliding and session windows in batch and streaming modes."""

from __future__ import annotations

from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from payflow.functions.time import (
    DAY,
    HOUR,
    TEN_MINUTES,
    utc_date,
    utc_weekday,
    week_start,
)
from payflow.operators.event_time import EventClock
from payflow.operators.windows import session_aggregate, window_aggregate
from payflow.sinks import FileSink, MemorySink
from tests.support import utc_time, multiset, collect_multiset, midnight, collect_rows


@pytest.fixture(params=["stored", "streamed"])
def counted(request, spark, feed, new_run, tmp_path):
    """Return a function that counts events per window in batch or streaming mode.

    Streaming mode delivers the events in two batches, then signals end of input.
    """

    def count_per_window(
        operator, timestamps, timestamp_type="timestamp", **window_kwargs
    ):
        def apply_operator(df, clock):
            common_kwargs = {
                "keys": ["key"],
                "time": "time",
                "aggregates": {"n": F.count("*")},
            }
            return operator(df, clock=clock, **common_kwargs, **window_kwargs).drop(
                "key"
            )

        source = feed(f"key string, time {timestamp_type}")
        rows = [(None, ts) for ts in timestamps]
        if request.param == "stored":
            source.deliver(*rows)
            return collect_multiset(apply_operator(source.read(), EventClock()))
        run = new_run()
        windowed_df = apply_operator(source.stream(), run.clock)
        sink = FileSink(str(tmp_path / "output"), windowed_df.schema)
        source.deliver(*rows[::2])
        run.start(windowed_df, sink).wait()
        source.deliver(*rows[1::2])
        run.end_input(spark)
        run.start(windowed_df, sink).wait()
        return collect_multiset(sink.read(spark))

    return count_per_window


def test_window_start_is_inclusive_and_end_is_exclusive(counted):
    pre_epoch = datetime(1969, 12, 31, 23, 50, tzinfo=UTC)
    timestamps = [
        utc_time("09:10"),
        utc_time("09:00"),
        utc_time("09:09:59.999999"),
        None,
        pre_epoch + TEN_MINUTES / 2,
    ]
    assert counted(window_aggregate, timestamps, size=TEN_MINUTES) == multiset(
        (utc_time("09:00"), utc_time("09:10"), 2),
        (utc_time("09:10"), utc_time("09:20"), 1),
        (pre_epoch, pre_epoch + TEN_MINUTES, 1),
    )


def test_sliding_windows_overlap(counted):
    assert counted(
        window_aggregate,
        [utc_time("09:40"), utc_time("09:05")],
        size=HOUR,
        step=HOUR / 2,
    ) == multiset(
        (utc_time("08:30"), utc_time("09:30"), 1),
        (utc_time("09:00"), utc_time("10:00"), 2),
        (utc_time("09:30"), utc_time("10:30"), 1),
    )


def test_local_day_window_spans_25_hours_when_dst_ends(counted):
    timestamps = [utc_time("22:00", day=24) + i * HOUR for i in range(27)]
    assert counted(
        window_aggregate, timestamps, size=DAY, zone="Europe/London"
    ) == multiset(
        (midnight(24), midnight(25), 1),
        (midnight(25), midnight(26), 25),
        (midnight(26), midnight(27), 1),
    )


def test_timestamp_ntz_ignores_session_time_zone_dst_gap(counted):
    dst_gap_start = datetime(2025, 3, 9, 2)
    actual = counted(
        window_aggregate, [dst_gap_start + HOUR / 2], "timestamp_ntz", size=HOUR
    )
    assert actual == multiset((dst_gap_start, dst_gap_start + HOUR, 1))


def test_deduplicates_within_and_across_batches(counted):
    timestamps = [
        utc_time("09:01"),
        utc_time("09:01"),
        utc_time("09:02"),
        utc_time("09:01"),
    ]
    actual = counted(window_aggregate, timestamps, size=TEN_MINUTES, distinct_by=[])
    assert actual == multiset((utc_time("09:00"), utc_time("09:10"), 2))


def test_event_on_gap_boundary_merges_adjacent_sessions(counted):
    timestamps = [
        utc_time("09:00"),
        utc_time("09:10"),
        utc_time("09:20"),
        utc_time("09:30:00.000001"),
    ]
    assert counted(session_aggregate, timestamps, gap=TEN_MINUTES) == multiset(
        (utc_time("09:00"), utc_time("09:30"), 3),
        (utc_time("09:30:00.000001"), utc_time("09:40:00.000001"), 1),
    )


@pytest.mark.parametrize("lateness", [None, HOUR])
def test_streaming_job_finishes_with_non_nullable_key(spark, feed, new_run, lateness):
    source = feed("time timestamp")
    run = new_run(lateness=lateness)
    sink = MemorySink()
    source.deliver((utc_time("09:00"),))
    stream_df = source.stream().withColumn("key", F.hash("time") != 0)
    windowed_df = window_aggregate(
        stream_df,
        keys=["key"],
        time="time",
        size=HOUR,
        aggregates={"n": F.count("*")},
        clock=run.clock,
    )
    run.finish(spark, lambda: run.start(windowed_df, sink))
    assert [(row.key, row.n) for row in sink.rows] == [(True, 1)]


def test_calendar_helpers_use_utc(table):
    df = table(
        "time timestamp", [(utc_time("00:30", day=5),), (utc_time("23:59", day=4),)]
    )
    assert collect_rows(
        df.select(utc_date("time"), utc_weekday("time"), week_start("time"))
    ) == [
        (midnight(5).date(), 0, utc_time("00:00", day=5)),
        (midnight(4).date(), 6, utc_time("00:00", day=-2)),
    ]
