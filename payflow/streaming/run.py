"""Starting, stopping and resuming the queries of a streaming job."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from payflow import storage
from payflow.functions.time import format_interval
from payflow.operators.event_time import EventClock
from payflow.session import settings_in_force
from payflow.sinks import Sink
from payflow.sources.replay import Replay

_log = logging.getLogger(__name__)

# Defaults that the session config can override. RocksDB keeps state off-heap, and changelog
# checkpointing uploads only a batch's changes rather than a snapshot. Tracking the state row count
# for progress metrics would cost an extra lookup per write, which halves throughput.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
# On a mounted file system, the default checkpoint manager spawns a process for every file rename.
_MOUNTED_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}
# Windows close in the batch after the one that advanced the watermark, even if no new rows arrive.
_REQUIRED_SETTINGS = {"spark.sql.streaming.noDataMicroBatches.enabled": "true"}
_POLL_SECONDS = 1
_END_OF_INPUT = "end-of-input"


class InputAfterEndError(RuntimeError):
    """Rows arrived after the input was marked finished, so they are excluded from all results."""


@dataclass(frozen=True)
class RunningJob:
    """A handle to a job's started queries. As a context manager, it stops them on exit."""

    queries: tuple[StreamingQuery, ...]
    _reviewed: dict[str, str] = field(default_factory=dict, init=False, repr=False)

    def and_start(self, start_job: Callable[[], RunningJob]) -> RunningJob:
        """Start more queries and return the combined job. Stop this job if they fail to start."""
        try:
            return RunningJob(self.queries + start_job().queries)
        except Exception:
            self.stop()
            raise

    def wait(self) -> RunningJob:
        """Block until all queries terminate. If one fails, stop the others and raise its error.

        Logs batches that drop late rows, and raises if rows arrive after the end of input.
        """
        with self:
            terminated = False
            while not terminated:
                terminated = all(
                    [query.awaitTermination(_POLL_SECONDS) for query in self.queries]
                )
                self._review_batches()
        return self

    def catch_up(self) -> None:
        """Block until all currently available source data has been processed."""
        for query in self.queries:
            query.processAllAvailable()
        self._review_batches()

    def stop(self) -> None:
        """Stop all queries. The next start resumes from their checkpoints."""
        for query in self.queries:
            query.stop()

    def rows_read(self) -> int:
        """Return the number of input rows in recent batches, across all queries."""
        return sum(
            progress.numInputRows
            for query in self.queries
            for progress in query.recentProgress
        )

    def late_groups_dropped(self) -> int:
        """Return the number of (window, key) groups that recent batches dropped as late."""
        return sum(
            _count_dropped_rows(progress)
            for query in self.queries
            for progress in query.recentProgress
        )

    def _review_batches(self) -> None:
        for query in self.queries:
            last_progress = query.lastProgress
            reviewed_until = self._reviewed.get(query.runId, "")
            if last_progress is None or last_progress.timestamp == reviewed_until:
                continue
            for progress in query.recentProgress:
                if progress.timestamp > reviewed_until:
                    self._reviewed[query.runId] = progress.timestamp
                    _warn_on_dropped_rows(progress)

    def __enter__(self) -> RunningJob:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.stop()


@dataclass(frozen=True)
class StreamRun:
    """Run configuration for a streaming job. Restarting with the same checkpoint resumes the job.

    Attributes:
        checkpoint: shared folder for offsets, watermark and state.
        lateness: how long a window accepts late data. None waits until the input ends, which only
            suits bounded input because state grows until then.
        every: trigger interval for a job that runs indefinitely. None processes the available data
            and stops.
        state_partitions: overrides ``spark.sql.shuffle.partitions``. Fixed by the first run.
    """

    checkpoint: str
    lateness: timedelta | None = None
    every: timedelta | None = None
    state_partitions: int | None = None

    @property
    def clock(self) -> EventClock:
        """The event-time clock that closes this job's windows."""
        return EventClock(self.lateness, f"{self.checkpoint}/{_END_OF_INPUT}")

    @property
    def step_folder(self) -> str:
        """The folder where this job's ``StatefulStep`` persists state between batches."""
        return f"{self.checkpoint}/carried"

    def start(
        self, df: DataFrame, sink: Sink, *, mode: str = "append", name: str = "main"
    ) -> RunningJob:
        """Start writing a stream to a sink. Each query in a job needs a unique ``name``."""
        spark = df.sparkSession
        trigger = (
            {"processingTime": format_interval(self.every)}
            if self.every
            else {"availableNow": True}
        )
        writer = sink.writer(df).outputMode(mode).trigger(**trigger)
        # A query copies the session's settings on start, so they can be restored immediately.
        with settings_in_force(spark, self._settings(spark)):
            return RunningJob(
                (writer.start(checkpointLocation=f"{self.checkpoint}/{name}"),)
            )

    def end_input(self, spark: SparkSession) -> None:
        """Mark the input as finished: the job's next batch is its last and closes every window.

        Works on a running job and on one that is started later. If the source limits the batch
        size, the job must have caught up first, as ``finish`` ensures. This cannot be undone.
        """
        if not self.has_ended(spark):
            storage.write_json_atomic(
                spark, f"{self.clock.end_marker_folder}/marker", "end of input"
            )

    def has_ended(self, spark: SparkSession) -> bool:
        """Return whether the input has been marked as finished."""
        return bool(storage.list_folder(spark, self.clock.end_marker_folder))

    def query_id(self, spark: SparkSession, name: str = "main") -> str:
        """Return a started query's id, which is tied to the checkpoint's contents, not its path."""
        return storage.read_json(spark, f"{self.checkpoint}/{name}/metadata")["id"]

    def finish(self, spark: SparkSession, start_job: Callable[[], RunningJob]) -> None:
        """Run a job over all available data, then end the input and run it once more."""
        if self.every:
            raise ValueError(
                "a job that runs without end cannot be finished; use end_input"
            )
        start_job().wait()
        self.end_input(spark)
        start_job().wait()

    def play(
        self,
        replay: Replay,
        start_job: Callable[[DataFrame], RunningJob],
        *,
        ends: bool,
    ) -> None:
        """Run a job over a replay, stopping after each delivery and resuming for the next.

        If ``ends`` is true, the last delivery also ends the input. Each delivery is replayed as a
        single batch, so the end marker cannot be processed ahead of any row.
        """
        for name in replay.releases():
            if ends and name == replay.names[-1]:
                self.end_input(replay.spark)
            start_job(replay.stream()).wait()

    def _settings(self, spark: SparkSession) -> dict[str, str]:
        defaults = dict(_STATE_SETTINGS)
        if storage.is_mounted(spark, self.checkpoint):
            defaults |= _MOUNTED_CHECKPOINT_SETTINGS
        settings = {key: spark.conf.get(key, value) for key, value in defaults.items()}
        if self.state_partitions is not None:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        return settings | _REQUIRED_SETTINGS


def _count_dropped_rows(progress: StreamingQueryProgress) -> int:
    return sum(
        operator.numRowsDroppedByWatermark for operator in progress.stateOperators
    )


def _warn_on_dropped_rows(progress: StreamingQueryProgress) -> None:
    input_ended = any(
        source.description.endswith(f"/{_END_OF_INPUT}]")
        and "logOffset" in str(source.startOffset)
        for source in progress.sources
    )
    if input_ended and progress.numInputRows:
        raise InputAfterEndError(
            f"{progress.numInputRows} rows came after the end of input; start with a new checkpoint"
        )
    if dropped_count := _count_dropped_rows(progress):
        _log.warning(
            "batch %d dropped late rows of %d closed windows",
            progress.batchId,
            dropped_count,
        )
