"""Provisional volumes for open windows, with late payments routed to a separate sink.

Spark's watermark would bound the state just as well, but it drops late rows without exposing them.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payflow import storage
from payflow.functions.status import is_settled
from payflow.functions.time import TEN_MINUTES, to_micros, period_end
from payflow.operators.event_time import END_OF_TIME_MICROS
from payflow.reports.volume import VOLUME_KEY, live_volume
from payflow.sinks import Fold, Sink
from payflow.sinks.commits import CommitStore
from payflow.streaming.steps import StepState, StatefulStep
from payflow.streaming.totals import IS_NEW, append_totals


def live_volume_fold(*extra_sum_cols: str) -> Fold:
    """Return the ``Fold`` that merges partial ``live_volume`` aggregates for each window."""
    max_aggs = {name: F.max(name) for name in ("window_end", "last_arrived_at")}
    sum_aggs = {
        name: F.sum(name) for name in ("total_amount", "payment_count", *extra_sum_cols)
    }
    return Fold(VOLUME_KEY, max_aggs | sum_aggs)


class ProvisionalVolumeStep(StatefulStep):
    """Emits updated totals for each window a batch changes, until ``lateness`` past its end."""

    def __init__(
        self,
        folder: str,
        output: Sink,
        late: Sink | None,
        time: str,
        lateness: timedelta,
    ) -> None:
        super().__init__(folder, output, late)
        self._time = time
        self._lateness = lateness

    def advance(
        self, batch_df: DataFrame, prev_state: StepState, store: CommitStore
    ) -> tuple[DataFrame, StepState]:
        payments = storage.materialize(batch_df, "payments")
        prev_watermark = prev_state.facts.get("watermark", -END_OF_TIME_MICROS)
        is_late = is_settled() & (
            F.unix_micros(period_end(self._time, TEN_MINUTES)) <= prev_watermark
        )
        watermark_expr = F.unix_micros(F.max(self._time)) - to_micros(self._lateness)
        watermark_expr = F.greatest(watermark_expr, F.lit(prev_watermark))
        late_count, watermark = payments.agg(
            F.count_if(is_late), watermark_expr
        ).first()
        self.set_aside(payments.filter(is_late), late_count)

        batch_totals = live_volume(payments.filter(~is_late), self._time)
        fold = live_volume_fold()
        is_open = F.unix_micros("window_end") > watermark
        affected_df, parts = append_totals(
            batch_totals, fold, prev_state.parts_for("open"), store, is_open
        )
        updated_totals = Fold(fold.keys, {**fold.combine, IS_NEW: F.max(IS_NEW)})(
            affected_df
        ).filter(IS_NEW)

        # No window in a part starts after the latest payment seen when that part was written.
        max_window_end = watermark + to_micros(self._lateness + TEN_MINUTES)
        expiry_by_part = {
            part: prev_state.facts.get("ends", {}).get(part, max_window_end)
            for part in parts
        }
        expiry_by_part = {
            part: expiry
            for part, expiry in expiry_by_part.items()
            if expiry > watermark
        }
        next_state = StepState(
            {"open": list(expiry_by_part)},
            {"watermark": watermark, "ends": expiry_by_part},
        )
        return updated_totals.select(*batch_totals.columns), next_state
