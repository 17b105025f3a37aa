"""Daily totals with a watermark that follows the slowest partition of a topic.

Spark's watermark follows the maximum event time of a source, so rows from a lagging partition are
dropped unless every day waits out a long delay. Here each partition has its own clock: the latest
event day seen on it. The watermark advances to the minimum clock among the partitions that received
a message within the idle timeout, or to the maximum clock if all are idle. A row is late if the
watermark passed its day before it arrived.

All of this is evaluated in broker time (``arrived_at``), and only up to the time through which
every partition has been read; later rows are buffered. A partition with consumer lag is therefore
not mistaken for idle, and the result does not depend on batch boundaries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payflow import storage
from payflow.codecs.transactions import inspect_transactions
from payflow.functions.money import sum_absolute
from payflow.functions.time import (
    DAY,
    SECOND,
    UTC,
    floor_div,
    to_micros,
    period_number,
    to_utc_ntz,
)
from payflow.operators.event_time import END_OF_TIME_MICROS
from payflow.schemas import (
    DAILY_TOTAL,
    TIMESTAMP,
    MONEY,
    TRANSACTION,
    LONG,
    build_schema,
)
from payflow.sinks import Sink
from payflow.sinks.commits import CommitStore
from payflow.streaming.run import RunningJob, StreamRun
from payflow.streaming.steps import StepState, StatefulStep

CLOSED_DAY = build_schema(DAILY_TOTAL, closed_at=TIMESTAMP)
LATE_TRANSACTION = build_schema(
    build_schema(partition_id=LONG, msg_offset=LONG, arrived_at=TIMESTAMP), TRANSACTION
)

_OPEN_DAY = build_schema(day=LONG, total_amount=MONEY, total_count=LONG)
_START_OF_TIME_MICROS = -END_OF_TIME_MICROS


@dataclass(frozen=True)
class PartitionClock:
    """Settings that determine when daily windows close.

    Attributes:
        zone: time zone that defines the day boundaries.
        idle_timeout: how long a partition can go without messages before it stops holding back
            the watermark.
        backlog_batches: a partition absent from this many consecutive batches is assumed to have
            had no backlog before them. Use 1 for Kafka, where a batch reads from every partition
            with a backlog. With None, a backlog may be read arbitrarily late, but output stalls
            while a partition has no messages: it is only confirmed to have been idle once it
            receives another message or the input ends.
        partitions: number of partitions in the topic. If None, days also wait ``backlog_batches``
            batches for unseen partitions.
    """

    zone: str = UTC
    idle_timeout: timedelta = 5 * SECOND
    backlog_batches: int | None = 1
    partitions: int | None = None

    def __post_init__(self) -> None:
        if self.backlog_batches is None and self.partitions is None:
            raise ValueError(
                "waiting for backlogs without a limit needs the number of partitions"
            )


def start_partition_aware_daily_totals(
    messages: DataFrame,
    output: Sink,
    run: StreamRun,
    clock: PartitionClock = PartitionClock(),
    *,
    late: Sink | None = None,
    columns: Sequence[str] = CLOSED_DAY.names,
) -> RunningJob:
    """Append ``columns`` of each day's totals once, when it closes. Late rows go to ``late``.

    ``closed_at`` is the broker time at which the day closed, or null if the end of input closed it.
    """
    # Any message marks its partition as active, even if it cannot be parsed.
    local_day = period_number(F.from_utc_timestamp("created_at", clock.zone), DAY)
    day = F.when(F.col("is_object"), local_day).alias("day")
    events_df = inspect_transactions(messages).select(*LATE_TRANSACTION.names, day)
    step = _PartitionClockStep(run.step_folder, output, late, clock, columns)
    return run.start(run.clock.with_end_marker(events_df, "arrived_at"), step)


@dataclass(frozen=True)
class _ClockState:
    """Watermark metadata persisted between batches. Times are broker time in microseconds."""

    judged_until: int = _START_OF_TIME_MICROS
    first_open_day: int = _START_OF_TIME_MICROS
    # (partition, clock, latest message time) as of ``judged_until``.
    clocks: Sequence[Sequence[int | None]] = ()
    # (partition, time of the latest message read, consecutive batches without a message).
    read: Sequence[Sequence[int]] = ()
    # Latest message time across all partitions after each recent batch, oldest first.
    fronts: Sequence[int] = ()
    # Latest message time in each part that still has buffered rows.
    waiting: Mapping[str, int] = field(default_factory=dict)


class _PartitionClockStep(StatefulStep):
    """Determines when each day closed, then aggregates the daily totals.

    Close times are derived from only a few rows per partition and idle timeout interval.
    """

    def __init__(
        self,
        folder: str,
        output: Sink,
        late: Sink | None,
        clock: PartitionClock,
        columns: Sequence[str],
    ) -> None:
        super().__init__(folder, output, late)
        self._clock = clock
        self._timeout = to_micros(clock.idle_timeout)
        self._columns = columns

    def advance(
        self, batch_df: DataFrame, prev_state: StepState, store: CommitStore
    ) -> tuple[DataFrame | None, StepState]:
        clock_state = _ClockState(**prev_state.facts)
        arrival_time = F.unix_micros("arrived_at")
        day = F.col("day")
        new_part = store.add_part(batch_df)
        new_df = store.read_parts([new_part], batch_df.schema)
        latest_by_partition = dict(
            new_df.groupBy("partition_id").agg(F.max(arrival_time)).collect()
        )
        has_ended = latest_by_partition.pop(None, None) == END_OF_TIME_MICROS
        read_progress, max_times, complete_until = self._reading(
            clock_state, latest_by_partition
        )
        cutoff = max(
            clock_state.judged_until, max_times[-1] if has_ended else complete_until
        )

        buffered_df = store.read_parts(clock_state.waiting, batch_df.schema).filter(
            arrival_time > clock_state.judged_until
        )
        ready_df = new_df.unionByName(buffered_df).filter(arrival_time <= cutoff)
        spans = storage.materialize(self._spans(ready_df, clock_state.clocks), "spans")
        watermark_times = self._advances(spans, clock_state.judged_until, cutoff)
        is_late = (day < clock_state.first_open_day) | (
            arrival_time > _day_close_time(watermark_times)
        ).eqNullSafe(True)
        batch_totals = self._sums_in_time(ready_df.filter(day.isNotNull()), is_late)

        first_open_day = max(
            [
                END_OF_TIME_MICROS if has_ended else clock_state.first_open_day,
                *watermark_times,
            ]
        )
        daily_totals = (
            store.read_parts(prev_state.parts_for("open"), _OPEN_DAY)
            .unionByName(batch_totals)
            .groupBy("day")
            .agg(*(F.sum(name).alias(name) for name in ("total_amount", "total_count")))
        )
        latest_by_part = {
            **clock_state.waiting,
            new_part: max(latest_by_partition.values(), default=_START_OF_TIME_MICROS),
        }
        buffered_parts = {
            name: latest for name, latest in latest_by_part.items() if latest > cutoff
        }
        clocks = (
            spans.groupBy("partition_id").agg(F.max("clock"), F.max("last")).collect()
        )
        next_clock_state = _ClockState(
            cutoff,
            first_open_day,
            [*map(list, clocks)],
            read_progress,
            max_times,
            buffered_parts,
        )
        parts = {
            "open": [store.add_part(daily_totals.filter(day >= first_open_day))],
            "waiting": list(buffered_parts),
        }
        closed_days = _with_window_bounds(
            daily_totals.filter(day < first_open_day), _day_close_time(watermark_times)
        )
        output_df = (
            closed_days.select(*self._columns)
            if first_open_day > clock_state.first_open_day
            else None
        )
        return output_df, StepState(parts, asdict(next_clock_state))

    def _sums_in_time(self, df: DataFrame, is_late: Column) -> DataFrame:
        """Return the daily totals of on-time rows and route late rows to the late sink."""
        totals = df.groupBy("day", is_late.alias("is_late")).agg(
            sum_absolute().alias("total_amount"),
            F.count("amount").alias("total_count"),
            F.count("*").alias("rows"),
        )
        totals = storage.materialize(totals, "days")
        late_count = totals.filter("is_late").agg(F.sum("rows")).first()[0]
        self.set_aside(df.filter(is_late).drop("day"), late_count or 0)
        return totals.filter("NOT is_late").select(*_OPEN_DAY.names)

    def _reading(
        self, clock_state: _ClockState, latest_by_partition: Mapping[int, int]
    ) -> tuple[list, list, int]:
        """Return updated ``read`` and ``fronts``, and the time up to which input is fully read."""
        read_progress = {
            partition: (latest, missed_batches + 1)
            for partition, latest, missed_batches in clock_state.read
        }
        read_progress |= {
            partition: (latest, 0) for partition, latest in latest_by_partition.items()
        }
        backlog_batches = self._clock.backlog_batches or 0
        max_times = [
            *[_START_OF_TIME_MICROS] * (backlog_batches + 1),
            *clock_state.fronts,
        ]
        max_times = [*max_times, max([max_times[-1], *latest_by_partition.values()])][
            -backlog_batches - 1 :
        ]
        assumed_read_until = (
            _START_OF_TIME_MICROS
            if self._clock.backlog_batches is None
            else max_times[0]
        )
        read_until = [
            (
                max(latest, assumed_read_until)
                if missed_batches >= backlog_batches
                else latest
            )
            for latest, missed_batches in read_progress.values()
        ]
        if (
            self._clock.partitions is None
            or len(read_progress) < self._clock.partitions
        ):
            read_until.append(assumed_read_until)
        return (
            [[partition, *state] for partition, state in read_progress.items()],
            max_times,
            min(read_until),
        )

    def _spans(
        self, events_df: DataFrame, clocks: Sequence[Sequence[int | None]]
    ) -> DataFrame:
        """Return the intervals ``[first, until)`` in which a partition is active at a ``clock``.

        Messages are bucketed into ticks as long as the idle timeout. A partition cannot go idle
        between messages in the same tick, so only the first and last are kept. The number of rows
        sorted per partition is thus bounded by the time range rather than the message volume.
        """
        arrival_time = F.unix_micros("arrived_at")
        buckets = events_df.groupBy(
            "partition_id", "day", floor_div(arrival_time, self._timeout).alias("tick")
        )
        buckets = buckets.agg(
            F.min(arrival_time).alias("first"), F.max(arrival_time).alias("last")
        ).drop("tick")
        if clocks:
            partitions, days, latest = (
                pa.array(column, pa.int64()) for column in zip(*clocks)
            )
            prev_clocks = pa.table(
                [partitions, days, latest, latest], names=buckets.columns
            )
            buckets = buckets.union(events_df.sparkSession.createDataFrame(prev_clocks))

        window_spec = Window.partitionBy("partition_id").orderBy("first", F.desc("day"))
        buckets = buckets.withColumns(
            {
                "clock": F.max("day").over(window_spec),
                "idle_after": F.max("last").over(window_spec) + self._timeout,
                "next": F.lead("first", default=END_OF_TIME_MICROS).over(window_spec),
            }
        )
        clock_advanced = ~F.col("clock").eqNullSafe(F.lag("clock").over(window_spec))
        return buckets.withColumns(
            {"until": F.least("next", "idle_after"), "moved": clock_advanced}
        )

    def _advances(self, spans: DataFrame, start: int, end: int) -> dict[int, int]:
        """Map each watermark day between ``start`` and ``end`` to the time after which it applied.

        The watermark can only advance when a clock advances or a partition goes idle, so only
        those times are evaluated.
        """
        spans = spans.filter(F.isnotnull("clock"))
        change_time = F.col("moment")
        first_seen_by_day = _build_lookup_map(
            dict(spans.groupBy("clock").agg(F.min("first")).collect())
        )
        max_clock = F.array_max(
            F.map_keys(
                F.map_filter(
                    first_seen_by_day, lambda _, seen_at: seen_at <= change_time
                )
            )
        )

        change_times = F.expr(
            "array(if(moved, first, NULL), if(idle_after < next, idle_after, NULL))"
        )
        changes_df = spans.select(
            F.explode(F.array_compact(change_times)).alias("moment")
        )
        changes_df = changes_df.select(
            F.greatest(change_time, F.lit(start)).alias("moment")
        ).distinct()
        changes_df = changes_df.filter(change_time < end).withColumn(
            "tick", floor_div(change_time, self._timeout)
        )
        ticks = F.sequence(
            *(floor_div(F.col(bound), self._timeout) for bound in ("first", "until"))
        )
        join_condition = F.expr(
            "tick = span_tick AND first <= moment AND moment < until"
        )
        return dict(
            changes_df.join(
                spans.withColumn("span_tick", F.explode(ticks)), join_condition, "left"
            )
            .groupBy("moment")
            .agg(F.min("clock").alias("slowest"))
            .groupBy(F.coalesce("slowest", max_clock))
            .agg(F.min("moment"))
            .collect()
        )


def _day_close_time(watermark_times: Mapping[int, int]) -> Column:
    """Return the time after which the watermark was past the row's day, or null."""
    close_time = F.when(F.lit(False), F.lit(None).cast(LONG))
    max_watermark = _START_OF_TIME_MICROS
    for watermark in sorted(watermark_times, key=watermark_times.get):
        if watermark > max_watermark:
            close_time = close_time.when(
                F.col("day") < watermark, watermark_times[watermark]
            )
            max_watermark = watermark
    return close_time


def _build_lookup_map(mapping: Mapping[int, int]) -> Column:
    keys, values = (
        F.lit(list(elements)).cast("array<bigint>")
        for elements in (mapping, mapping.values())
    )
    return F.map_from_arrays(keys, values)


def _with_window_bounds(daily_totals: DataFrame, close_time: Column) -> DataFrame:
    def to_day_start(day: Column) -> Column:
        return to_utc_ntz(F.timestamp_micros(day * to_micros(DAY)))

    bounds = {
        "window_start": to_day_start(F.col("day")),
        "window_end": to_day_start(F.col("day") + 1),
    }
    return daily_totals.withColumns(
        bounds | {"closed_at": F.timestamp_micros(close_time)}
    )
