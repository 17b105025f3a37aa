"""A date-partitioned Parquet table with atomic partition overwrites, merges and upserts.

Overwriting partitions in place is not atomic and cannot record what was applied, so retrying an
interrupted merge would double-count rows. Instead, new versions of the affected partitions are
written alongside the old ones, and a single commit switches to them and records the change.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from payflow import storage
from payflow.schemas import TEXT, LONG, conform_to_schema, build_schema
from payflow.sinks.commits import CommitStore
from payflow.sinks.keyed import KEY_HASH, Fold

# Number of commits a reader can lag behind before the files it reads may be deleted.
KEPT_VERSIONS = 16


@dataclass(frozen=True)
class Change:
    """Idempotency key for a table write: a named delivery, or a stream and its batch ID."""

    source: str
    sequence: int = 0


@dataclass(frozen=True)
class _Version:
    number: int
    days: dict[str, list[str]] = field(default_factory=dict)
    applied: dict[str, int] = field(default_factory=dict)

    def includes(self, change: Change) -> bool:
        return self.applied.get(change.source, -1) >= change.sequence

    def folders(self, days: Collection[str] | None = None) -> list[str]:
        selected = (
            names for day, names in self.days.items() if days is None or day in days
        )
        return [name for names in selected for name in names]

    def parts(self) -> set[str]:
        return {name.partition("/")[0] for name in self.folders()}


class DayTable:
    """A table with one row per ``fold`` key, partitioned by the date expression ``day``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        day_name: str,
        day: Column,
        fold: Fold,
    ) -> None:
        self.schema = schema
        self._spark = spark
        self._folder = CommitStore(spark, path)
        self._day_name = day_name
        self._day = F.coalesce(day.cast(TEXT), F.lit("undated"))
        self._fold = fold

    def read(self, days: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to the given ISO dates."""
        version = self._current()
        selected = {day for day in version.days if days is None or day in days}
        uncompacted = {day for day in selected if len(version.days[day]) > 1}
        compacted_df = self._rows_in(version.folders(selected - uncompacted)).drop(
            KEY_HASH
        )
        merged_df = conform_to_schema(
            self._fold(self._rows_in(version.folders(uncompacted))), self.schema
        )
        return compacted_df.unionByName(merged_df)

    def day_folders(self) -> dict[str, list[str]]:
        """Return each day's folders. If a day has several, readers must merge them by key."""
        days = self._current().days
        return {
            day: [self._folder.part_path(name) for name in days[day]] for day in days
        }

    def superseded_folders(self) -> list[str]:
        """List the partition folders that the current version does not reference.

        A long-running writer deletes its own after ``KEPT_VERSIONS`` commits. Those from earlier
        runs are left to a retention job, which can delete them while no writer is active.
        """
        on_disk = {
            f"{part}/{name}"
            for part in self._folder.part_names()
            for name in self._days_in(part)
        }
        unreferenced = on_disk - set(self._current().folders())
        return [self._folder.part_path(name) for name in sorted(unreferenced)]

    def has_applied(self, change: Change) -> bool:
        """Return whether the change has already been committed."""
        return self._current().includes(change)

    def replace_days(self, rows: DataFrame) -> None:
        """Overwrite only the date partitions present in ``rows``."""
        version = self._current()
        self._commit(version, version.days | self._written(rows))

    def add(self, rows: DataFrame, change: Change) -> bool:
        """Upsert ``rows`` using merge-on-read; return False if the change was already applied.

        The input must have one row per key, and the keys must determine the day. A partition is
        compacted once it has several folders of similar size.
        """
        version = self._current()
        if version.includes(change):
            return False
        days, to_compact = dict(version.days), []
        for day, new_folders in self._written(rows).items():
            folders = days.get(day, []) + new_folders
            num_retained = self._folder.kept_apart(folders)
            days[day], to_compact = (
                folders[:num_retained],
                to_compact + folders[num_retained:],
            )
        if to_compact:
            compacted = self._written(self._fold(self._rows_in(to_compact)))
            days |= {
                day: days[day] + new_folders for day, new_folders in compacted.items()
            }
        self._commit(version, days, change)
        return True

    def merge(
        self, rows: DataFrame, change: Change, *, keys_can_change_day: bool = False
    ) -> bool:
        """Upsert ``rows`` using copy-on-write; return False if the change was already applied.

        With ``keys_can_change_day``, stored key hashes locate matching keys in other partitions.
        ``rows`` is evaluated more than once, so materialize it if it is expensive to compute.
        """
        version = self._current()
        if version.includes(change):
            return False
        updates_df = conform_to_schema(rows, self.schema)
        affected = self._days_of(updates_df)
        if keys_can_change_day and (
            other_folders := version.folders(version.days.keys() - affected)
        ):
            affected |= self._days_of(
                self._fold.matching(self._rows_in(other_folders), updates_df)
            )
        existing_df = self._rows_in(version.folders(affected)).drop(KEY_HASH)
        unchanged = {
            day: names for day, names in version.days.items() if day not in affected
        }
        self._commit(
            version,
            unchanged | self._written(self._fold(existing_df.unionByName(updates_df))),
            change,
        )
        return True

    def _current(self) -> _Version:
        return self._version(self._folder.latest_number())

    def _version(self, number: int) -> _Version:
        return _Version(number, **self._folder.note(number))

    def _rows_in(self, folders: Collection[str]) -> DataFrame:
        return self._folder.read_parts(
            folders, build_schema(self.schema, **{KEY_HASH: LONG})
        )

    def _days_of(self, rows: DataFrame) -> set[str]:
        return {day for (day,) in rows.select(self._day).distinct().collect()}

    def _days_in(self, part: str) -> list[str]:
        return storage.list_folder(self._spark, self._folder.part_path(part))

    def _written(self, rows: DataFrame) -> dict[str, list[str]]:
        dated_df = self._fold.hashed(conform_to_schema(rows, self.schema)).withColumn(
            self._day_name, self._day
        )
        # Rebalance so that small partitions get one file and skewed ones are split across tasks.
        dated_df = dated_df.hint("rebalance", self._day_name)
        sorted_df = dated_df.sortWithinPartitions(self._day_name, KEY_HASH)
        part = self._folder.add_part(sorted_df, self._day_name)
        if not (names := self._days_in(part)):
            storage.discard(self._spark, self._folder.part_path(part))
        return {name.partition("=")[2]: [f"{part}/{name}"] for name in names}

    def _commit(
        self, base: _Version, days: dict[str, list[str]], change: Change | None = None
    ) -> None:
        applied = base.applied | ({change.source: change.sequence} if change else {})
        self._folder.commit(base.number + 1, {"days": days, "applied": applied})

        expired = base.number - KEPT_VERSIONS
        for name in self._version(expired).parts() - self._version(expired + 1).parts():
            storage.discard(self._spark, self._folder.part_path(name))
