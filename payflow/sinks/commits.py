"""Atomic commits for groups of Parquet writes."""

from __future__ import annotations

import bisect
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from payflow import storage
from payflow.session import create_empty_df
from payflow.sinks import keyed


@dataclass(frozen=True)
class CommitStore:
    """Immutable Parquet parts, with numbered JSON manifests that list the active ones.

    A writer adds parts and then commits a manifest that references them. If it fails in between,
    its parts remain unreferenced and the write can safely be retried.
    """

    spark: SparkSession
    path: str
    added_parts: set[str] = field(default_factory=set, init=False)

    def add_part(self, df: DataFrame, partition_by: str | None = None) -> str:
        """Write ``df`` to a new folder and return the part name to use in manifests."""
        folder = storage.make_unique_path(self._parts, "part")
        df.write.parquet(folder, partitionBy=partition_by)
        name = folder.rpartition("/")[2]
        self.added_parts.add(name)
        return name

    def read_parts(self, names: Iterable[str], schema: StructType) -> DataFrame:
        """Read the given parts, or subfolders of them."""
        paths = [self.part_path(name) for name in names]
        if not paths:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def part_path(self, name: str) -> str:
        """Return the path of a part."""
        return f"{self._parts}/{name}"

    def part_names(self) -> list[str]:
        """List all parts on disk, including those that no manifest references."""
        return storage.list_folder(self.spark, self._parts)

    def kept_apart(self, names: Sequence[str]) -> int:
        """Return how many leading parts, ordered oldest first, to exclude from compaction."""
        if len(names) < keyed.COMPACTION_FAN_IN:
            return len(names)
        paths = map(self.part_path, names)
        return keyed.kept_apart(
            [storage.size_in_bytes(self.spark, path) for path in paths]
        )

    def commit(self, version: int, manifest: dict[str, Any]) -> None:
        """Commit a manifest. Raises ``FileExistsError`` if the version is already committed."""
        storage.write_json_atomic(self.spark, self.note_path(version), manifest)

    def has_note(self, version: int) -> bool:
        """Return whether this version has been committed."""
        return storage.exists(self.spark, self.note_path(version))

    def note(self, version: int) -> dict[str, Any]:
        """Read a version's manifest. Versions start at 0; negative ones have an empty manifest."""
        if version < 0:
            return {}
        return storage.read_json(self.spark, self.note_path(version))

    def note_path(self, version: int) -> str:
        """Return the path of a version's manifest."""
        return f"{self.path.rstrip('/')}/commits/{version:012d}.json"

    def note_numbers(self) -> list[int]:
        """List the versions that have a manifest on disk, in ascending order."""
        names = storage.list_folder(self.spark, f"{self.path.rstrip('/')}/commits")
        return [int(name.removesuffix(".json")) for name in names]

    def latest_number(self) -> int:
        """Find the last consecutive version from 0 without listing the folder; -1 if none."""
        bound = 1
        while self.has_note(bound - 1):
            bound *= 2
        first_missing = bisect.bisect_left(
            range(bound),
            True,
            lo=bound // 2,
            key=lambda version: not self.has_note(version),
        )
        return first_missing - 1

    @property
    def _parts(self) -> str:
        return f"{self.path.rstrip('/')}/parts"
