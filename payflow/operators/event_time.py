"""Watermark policies that close streaming windows by event time, at the end of input, or never.

Spark only emits a window once the watermark has passed it, so the last windows of a bounded input
would stay open indefinitely. The stream therefore also watches a folder for an end marker, which is
read as a sentinel row with a far-future timestamp. It advances the watermark past every real
window, while its own window never closes and is never emitted.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payflow import storage
from payflow.functions.columns import prevent_pushdown
from payflow.functions.time import SECOND, format_interval

# In the year 33658: later than any feed timestamp, with headroom for window arithmetic.
END_OF_TIME_MICROS = 10**18

_INPUT_PHASE = "_input_phase"


@dataclass(frozen=True)
class EventClock:
    """Watermark policy that determines which rows are late and when windows are final.

    With ``lateness``, a window closes once event time is that far past its end, and its rows in
    later micro-batches are dropped. Without ``lateness``, no row is considered late.

    With ``end_marker_folder``, a file in that folder closes all open windows.

    By default no window closes, which suits batch tables and streams in update mode.
    """

    lateness: timedelta | None = None
    end_marker_folder: str | None = None

    def admit(
        self, df: DataFrame, time: str, predicate: Column | None = None
    ) -> DataFrame:
        """Prepare rows that match ``predicate`` and have an event time for windowed aggregation.

        Rows that fail the predicate still advance the watermark. Do not filter the result before
        aggregating, as that would remove the end marker.
        """
        predicate = F.lit(True) if predicate is None else predicate
        if df.isStreaming and self.lateness is not None:
            watermarked = self.with_end_marker(df, time).withWatermark(
                time, format_interval(self.lateness)
            )
            # Use a single predicate that references the time column. Catalyst pushes any other
            # filter below the watermark, where the removed rows would no longer advance it.
            should_keep = is_end_marker(time) | predicate
            return watermarked.filter(
                F.when(F.isnull(time), False).otherwise(should_keep)
            )
        filtered = df.filter(predicate & F.isnotnull(time))
        if df.isStreaming and self.end_marker_folder:
            return _hold_watermark_until_end(self.with_end_marker(filtered, time), time)
        return filtered

    def with_end_marker(self, stream: DataFrame, time: str) -> DataFrame:
        """Append a sentinel row of nulls with a far-future timestamp once the input has ended."""
        if self.end_marker_folder is None:
            return stream
        storage.make_folder(stream.sparkSession, self.end_marker_folder)
        markers = stream.sparkSession.readStream.text(self.end_marker_folder)
        sentinel = markers.select(
            F.timestamp_micros(F.lit(END_OF_TIME_MICROS)).alias(time)
        )
        # Spark omits empty sources from a batch's plan and rejects a state key that changes from
        # non-nullable to nullable. prevent_pushdown makes these columns nullable in every batch.
        non_nullable_cols = [
            field.name for field in stream.schema if not field.nullable
        ]
        nullable_df = stream.withColumns(
            {name: prevent_pushdown(F.col(name)) for name in non_nullable_cols}
        )
        return nullable_df.unionByName(sentinel, allowMissingColumns=True)


def is_end_marker(time: str) -> Column:
    """Check whether the row is the sentinel added by ``EventClock.with_end_marker``."""
    return F.unix_micros(time).eqNullSafe(END_OF_TIME_MICROS)


def watermark_grouping_keys(df: DataFrame) -> list[str]:
    """Return the grouping columns needed to finalize aggregates of ``EventClock.admit`` output."""
    return [_INPUT_PHASE] if _INPUT_PHASE in df.columns else []


def _hold_watermark_until_end(stream: DataFrame, time: str) -> DataFrame:
    """Set the watermark on a synthetic timestamp that only advances when the end marker arrives."""
    phase = F.timestamp_seconds(F.when(is_end_marker(time), 2).otherwise(1))
    return stream.withColumn(_INPUT_PHASE, phase).withWatermark(
        _INPUT_PHASE, format_interval(SECOND)
    )
