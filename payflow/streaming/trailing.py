"""Trailing counts and sums for streams, where Spark does not support window functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from payflow import storage
from payflow.functions.time import to_micros
from payflow.operators.event_time import END_OF_TIME_MICROS
from payflow.operators.trailing import CHANGE_AT, TrailingFrame
from payflow.sinks import Sink
from payflow.sinks.commits import CommitStore
from payflow.streaming.run import RunningJob, StreamRun
from payflow.streaming.steps import StepState, StatefulStep

_COUNTED = "_counted"
_ON_TIME = "_in_time"


def start_trailing_totals(
    df: DataFrame,
    frame: TrailingFrame,
    output: Sink,
    run: StreamRun,
    *,
    columns: list[Column | str],
    counted: Column,
    finish: Callable[[DataFrame], DataFrame] = lambda totals: totals,
    late: Sink | None = None,
    waits_for_ties: bool = True,
) -> RunningJob:
    """Emit each ``counted`` row's ``columns`` and frame totals once, after the watermark passes it.

    All rows advance event time, counted or not. ``finish`` is applied to each batch of results;
    rows with the same timestamp are always in the same batch. Counted rows that arrive behind the
    watermark are excluded from all frames, and their ``columns`` are written to ``late``.

    If ``waits_for_ties`` is false, a row is emitted as soon as the watermark reaches it, and a row
    with the same timestamp in a later batch is late.
    """
    delay_micros = (
        None if run.lateness is None else to_micros(run.lateness) - (not waits_for_ties)
    )
    flagged_df = df.select(*columns, counted.alias(_COUNTED))
    step = _TrailingStep(run.step_folder, output, late, frame, delay_micros, finish)
    return run.start(run.clock.with_end_marker(flagged_df, frame.time), step)


class _TrailingStep(StatefulStep):
    """Advances a watermark and incrementally applies the frame changes that it passes.

    State holds one balance per active key, plus each batch's rows, written once with their time
    range. A batch reads only the parts whose rows enter or leave a frame between the previous and
    the new watermark, so its cost does not grow with the frame length. A part is evicted once its
    last row has expired.
    """

    def __init__(
        self,
        folder: str,
        output: Sink,
        late: Sink | None,
        frame: TrailingFrame,
        delay_micros: int | None,
        finish: Callable[[DataFrame], DataFrame],
    ) -> None:
        super().__init__(folder, output, late)
        self._frame = frame
        self._delay_micros = delay_micros
        self._finish = finish

    def advance(
        self, batch_df: DataFrame, prev_state: StepState, store: CommitStore
    ) -> tuple[DataFrame, StepState]:
        frame = self._frame
        prev_watermark = prev_state.facts.get("horizon", -END_OF_TIME_MICROS)
        time_ranges = dict(prev_state.facts.get("time_ranges", {}))

        flagged_df = self._marked(batch_df, prev_watermark)
        new_part = store.add_part(flagged_df)
        new_df = store.read_parts([new_part], flagged_df.schema)
        batch_stats = self._times_in(new_df)
        self.set_aside(
            new_df.filter(~F.col(_ON_TIME)).drop(_ON_TIME), batch_stats.late_rows
        )
        if batch_stats.first is not None:
            time_ranges[new_part] = (batch_stats.first, batch_stats.last)
        watermark = max(prev_watermark, self._horizon_at(batch_stats.latest))

        lifetime = frame.lifetime_micros
        active_parts = [
            part
            for part, (first, last) in time_ranges.items()
            if any(
                first + offset < watermark and last + offset >= prev_watermark
                for offset in (0, lifetime)
            )
        ]
        history_df = (
            store.read_parts(active_parts, flagged_df.schema)
            .filter(_ON_TIME)
            .drop(_ON_TIME)
        )
        changes = frame.changes(history_df)
        ready_changes = changes.filter(
            (F.col(CHANGE_AT) >= prev_watermark) & (F.col(CHANGE_AT) < watermark)
        )
        prev_balances = store.read_parts(
            prev_state.parts_for("balances"), frame.balances(ready_changes).schema
        )
        combined_df = storage.materialize(
            ready_changes.unionByName(prev_balances, allowMissingColumns=True),
            "changes",
        )

        retained_ranges = {
            part: bounds
            for part, bounds in time_ranges.items()
            if bounds[1] + lifetime >= watermark
        }
        balance_parts = (
            [store.add_part(frame.balances(combined_df))] if retained_ranges else []
        )
        next_state = StepState(
            parts={"history": list(retained_ranges), "balances": balance_parts},
            facts={"horizon": watermark, "time_ranges": retained_ranges},
        )
        return self._finish(frame.totals_from(combined_df)), next_state

    def _marked(self, batch_df: DataFrame, watermark: int) -> DataFrame:
        """Add the ``_ON_TIME`` flag, then null all columns but event time in uncounted rows."""
        time_col = self._frame.time
        is_counted = F.col(_COUNTED)
        flagged_df = batch_df.withColumn(_ON_TIME, F.unix_micros(time_col) >= watermark)
        masked_cols = {
            name: F.when(is_counted, F.col(name))
            for name in flagged_df.columns
            if name != time_col
        }
        return flagged_df.withColumns(masked_cols).drop(_COUNTED)

    def _times_in(self, flagged_df: DataFrame) -> Row:
        event_time = F.unix_micros(self._frame.time)
        accepted_event_time = F.when(F.col(_ON_TIME), event_time)
        return flagged_df.agg(
            F.max(event_time).alias("latest"),
            F.min(accepted_event_time).alias("first"),
            F.max(accepted_event_time).alias("last"),
            F.count_if(~F.col(_ON_TIME)).alias("late_rows"),
        ).first()

    def _horizon_at(self, max_event_time: int | None) -> int:
        """Compute the watermark from the maximum event time seen."""
        if max_event_time == END_OF_TIME_MICROS:
            return max_event_time
        if max_event_time is None or self._delay_micros is None:
            return -END_OF_TIME_MICROS
        return max_event_time - self._delay_micros
