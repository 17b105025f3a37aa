"""Stateful streaming operators written as batch queries over tables persisted between batches.

Spark's custom state APIs pass all rows for a key to one Python call and store its history in one
state entry, which does not scale to hot keys. Inside ``foreachBatch`` the full DataFrame API is
available instead, including the operators that split hot keys.
"""

from __future__ import annotations

import logging
from abc import abstractmethod
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from payflow import storage
from payflow.sinks.base import Sink, drain
from payflow.sinks.commits import CommitStore

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StepState:
    """State persisted between micro-batches: Parquet parts by role, and metadata in ``facts``."""

    parts: dict[str, list[str]] = field(default_factory=dict)
    facts: dict[str, Any] = field(default_factory=dict)

    def parts_for(self, role: str) -> list[str]:
        """Return the part names for ``role``, or an empty list before the first batch."""
        return self.parts.get(role, [])

    def all_parts(self) -> set[str]:
        """Return the names of all parts referenced by this state."""
        return {name for names in self.parts.values() for name in names}


class StatefulStep(Sink):
    """Transforms each micro-batch for a downstream sink, persisting state between batches.

    Output is written before the state is committed, both under the batch id. After a failure, the
    batch is reprocessed from the same state, so an idempotent sink such as ``BatchLog`` gets every
    row exactly once.

    A process deletes the parts it wrote once they are no longer referenced. Unreferenced parts from
    earlier processes are never read; ``list_superseded_state`` lists them for a retention job.
    """

    def __init__(self, folder: str, output: Sink, late: Sink | None = None) -> None:
        self._folder = folder
        self._output = output
        self._late = late
        self._batch_id = 0

    @abstractmethod
    def advance(
        self, batch_df: DataFrame, prev_state: StepState, store: CommitStore
    ) -> tuple[DataFrame | None, StepState]:
        """Process a micro-batch and return its output rows, if any, and the next state."""

    def set_aside(self, late_df: DataFrame, late_count: int) -> None:
        """Log the number of late rows and write them to the late sink, if one is configured."""
        if late_count:
            _log.warning("batch %d: %d rows came too late", self._batch_id, late_count)
            if self._late:
                self._late.write(late_df, self._batch_id)

    def write(self, df: DataFrame, batch_id: int | None = None) -> None:
        if batch_id is None:
            raise ValueError(
                "state is carried by batch number, so this sink only takes a stream"
            )
        spark = df.sparkSession
        store = CommitStore(spark, self._folder)
        if store.has_note(batch_id):
            drain(df)
            return
        self._batch_id, prev_state = batch_id, StepState(**store.note(batch_id - 1))
        with storage.scratch_space(spark):
            output_df, next_state = self.advance(df, prev_state, store)
            if output_df is not None:
                self._output.write(output_df, batch_id)
        store.commit(batch_id, asdict(next_state))

        storage.discard(spark, store.note_path(batch_id - 1))
        for name in (
            prev_state.all_parts() | store.added_parts
        ) - next_state.all_parts():
            storage.discard(spark, store.part_path(name))


def list_superseded_state(spark: SparkSession, folder: str) -> list[str]:
    """List a step's parts and commit files that are safe to delete while its job is stopped."""
    store = CommitStore(spark, folder)
    *older_batch_ids, latest_batch_id = store.note_numbers() or [-1]
    unused_parts = (
        set(store.part_names()) - StepState(**store.note(latest_batch_id)).all_parts()
    )
    return [
        *map(store.note_path, older_batch_ids),
        *map(store.part_path, sorted(unused_parts)),
    ]
