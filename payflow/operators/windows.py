"""Keyed event-time window aggregations for batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payflow.functions.columns import alias_columns
from payflow.functions.time import (
    DAY,
    format_interval,
    from_utc_ntz,
    add_duration,
    to_utc_ntz,
)
from payflow.operators.event_time import EventClock, watermark_grouping_keys
from payflow.schemas import TIMESTAMP_NTZ

_WINDOW = "_window"
_WINDOW_TIME = "_window_time"
# Spark's initial watermark treats pre-1970 rows as late, so shift event times forward by this much.
_EPOCH_OFFSET = 12_000 * 366 * DAY


def window_aggregate(
    rows: DataFrame,
    *,
    keys: Sequence[str],
    time: str,
    size: timedelta,
    aggregates: Mapping[str, Column],
    step: timedelta | None = None,
    zone: str | None = None,
    counted: Column | None = None,
    distinct_by: Sequence[str] | None = None,
    clock: EventClock = EventClock(),
) -> DataFrame:
    """Aggregate rows by key over tumbling windows, or sliding windows if ``step`` is given.

    Window starts are inclusive and ends are exclusive. Partial aggregation runs before the
    shuffle, so a hot key shuffles only one row per task and window.

    Args:
        time: Event time column. Rows with a null event time are dropped. If the column is
            TIMESTAMP_NTZ, so are the window bounds.
        zone: Time zone whose local time the windows align to. Bounds are returned as
            TIMESTAMP_NTZ, and a daily window spans 23 or 25 hours at a DST transition.
        counted: Predicate selecting the rows to aggregate. In a stream, excluded rows still
            advance event time.
        distinct_by: Columns to deduplicate on, in addition to the keys and event time.
            Aggregates can then only reference these columns.
        clock: Controls when streaming windows close.

    Returns:
        One row per key and non-empty window: keys, window_start, window_end and aggregates.
    """
    is_ntz = rows.schema[time].dataType == TIMESTAMP_NTZ
    use_local_time = is_ntz or zone is not None
    if use_local_time:
        # Watermarks require an instant, so treat local time as UTC for windowing.
        local_time = from_utc_ntz(time) if is_ntz else F.from_utc_timestamp(time, zone)
        rows = rows.withColumn(_WINDOW_TIME, local_time)
        time = _WINDOW_TIME

    group_cols = [*keys, _WINDOW]
    bounds = {field: F.col(_WINDOW)[field] for field in ("start", "end")}
    if clock.lateness is not None:
        offset = _EPOCH_OFFSET - _EPOCH_OFFSET % (step or size)
        rows = rows.withColumn(_WINDOW_TIME, add_duration(time, offset))
        time = _WINDOW_TIME
        bounds = {
            field: add_duration(bound, -offset) for field, bound in bounds.items()
        }
    if use_local_time:
        bounds = {field: to_utc_ntz(bound) for field, bound in bounds.items()}

    rows = clock.admit(rows, time, counted)
    rows = rows.withColumn(
        _WINDOW, F.window(time, format_interval(size), format_interval(step or size))
    )
    group_cols += watermark_grouping_keys(rows)
    if distinct_by is not None:
        # Deduplicate with an aggregation, since streaming dropDuplicates shuffles every duplicate.
        rows = rows.groupBy(*group_cols, *distinct_by, F.unix_micros(time)).count()
    return (
        rows.groupBy(*group_cols)
        .agg(*alias_columns(aggregates))
        .select(
            *keys,
            *(bound.alias(f"window_{field}") for field, bound in bounds.items()),
            *aggregates,
        )
    )


def session_aggregate(
    rows: DataFrame,
    *,
    keys: Sequence[str],
    time: str,
    gap: timedelta,
    aggregates: Mapping[str, Column],
    counted: Column | None = None,
    clock: EventClock = EventClock(),
) -> DataFrame:
    """Aggregate rows by key into sessions whose consecutive events are at most ``gap`` apart.

    ``session_start`` is the first event time and ``session_end`` is the last plus the gap. Streams
    started by ``StreamRun`` merge sessions within each task before the shuffle, so a hot key
    shuffles a few sessions per task instead of all its rows. Spark does not do this for batch
    queries, so read skewed tables as streams.
    """
    offset = timedelta(0) if clock.lateness is None else _EPOCH_OFFSET
    rows = clock.admit(
        rows.withColumn(_WINDOW_TIME, add_duration(time, offset)), _WINDOW_TIME, counted
    )
    session = F.session_window(_WINDOW_TIME, format_interval(gap))
    return (
        rows.groupBy(*watermark_grouping_keys(rows), *keys, session)
        .agg(*alias_columns(aggregates))
        .select(
            *keys,
            add_duration("session_window.start", -offset).alias("session_start"),
            add_duration("session_window.end", -offset).alias("session_end"),
            *aggregates,
        )
    )
