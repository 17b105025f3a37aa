"""Sinks that append files to a folder."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from payflow import storage
from payflow.schemas import TEXT, TIMESTAMP_NTZ, LONG, conform_to_schema, build_schema
from payflow.session import create_empty_df
from payflow.sinks.base import Sink, drain

BATCH_ID = "batch_id"

_APPENDED = "_appended"
_FORMAT_OPTIONS = {
    "parquet": {},
    "json": {
        "ignoreNullFields": "false",
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    },
}


@dataclass(frozen=True)
class FileSink(Sink):
    """A table of Parquet or JSON Lines files with a schema enforced on write.

    Streaming appends are exactly-once: Spark records each batch's files in a metadata log inside
    the folder, and ``read`` ignores unlisted files. Write to a folder from either a single stream
    or batch jobs, not both.
    """

    path: str
    schema: StructType
    format: str = "parquet"

    def fitted(self, df: DataFrame) -> DataFrame:
        df = conform_to_schema(df, self.schema)
        if self.format != "json":
            return df
        # Unlike a format pattern, the cast omits fractional seconds when they are zero.
        ntz_columns = [
            field.name for field in self.schema if field.dataType == TIMESTAMP_NTZ
        ]
        return df.withColumns({name: F.col(name).cast(TEXT) for name in ntz_columns})

    def write(self, df: DataFrame, batch_id: int | None = None) -> None:
        if batch_id is None:
            self.fitted(df).write.save(
                self.path, self.format, "append", **self._options
            )
            return
        query_id = df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if not self.append_once(df, f"{query_id}-{batch_id}"):
            drain(df)

    def append_once(self, df: DataFrame, write_id: str) -> bool:
        """Append ``df`` idempotently and return whether ``write_id`` was new.

        Files are first committed to a hidden staging folder, then moved into the table. The empty
        folder remains as a marker, and a retry after an interruption moves any remaining files.
        """
        spark = df.sparkSession
        marker_folder = self._record_of(write_id)
        is_new = not storage.exists(spark, marker_folder)
        if is_new:
            temp_path = storage.make_unique_path(f"{self.path}/{_APPENDED}", "_draft")
            self.fitted(df).write.save(temp_path, self.format, **self._options)
            storage.publish(spark, temp_path, marker_folder)
        for file in storage.list_folder(spark, marker_folder):
            storage.publish(spark, f"{marker_folder}/{file}", f"{self.path}/{file}")
        return is_new

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        writer = self.fitted(stream).writeStream.format(self.format)
        return writer.options(path=self.path, **self._options)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows from completed writes."""
        if not storage.exists(spark, self.path):
            return create_empty_df(spark, self.schema)
        reader = spark.read.options(mode="FAILFAST", **self._options)
        return reader.load(self.path, self.format, self.schema)

    def _record_of(self, write_id: str) -> str:
        return f"{self.path}/{_APPENDED}/{quote(write_id, safe='')}.done"

    @property
    def _options(self) -> dict[str, str]:
        return _FORMAT_OPTIONS[self.format]


@dataclass(frozen=True)
class BatchLog(Sink):
    """A sink that writes each batch exactly once, to its own Parquet partition.

    Unlike ``FileSink``, it supports update output mode, where later rows supersede earlier ones.
    Batches are identified only by batch ID, so each checkpoint needs its own output folder.
    """

    path: str
    schema: StructType

    def fitted(self, df: DataFrame) -> DataFrame:
        return conform_to_schema(df, self.schema)

    def write(self, df: DataFrame, batch_id: int | None = None) -> None:
        if batch_id is None:
            partitions = storage.list_folder(df.sparkSession, self.path)
            batch_id = max(
                (int(name.partition("=")[2]) + 1 for name in partitions), default=0
            )
        if not write_once(self.fitted(df), self.path, f"{BATCH_ID}={batch_id}"):
            drain(df)

    def revisions(self, spark: SparkSession) -> DataFrame:
        """Read all rows, each with the ``batch_id`` that wrote it."""
        schema = build_schema(self.schema, **{BATCH_ID: LONG})
        if not storage.exists(spark, self.path):
            return create_empty_df(spark, schema)
        return spark.read.schema(schema).parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows, without the ``batch_id`` column."""
        return self.revisions(spark).drop(BATCH_ID)

    def latest(self, spark: SparkSession, keys: Sequence[str]) -> DataFrame:
        """Return the latest row for each key."""
        value_columns = [name for name in self.schema.names if name not in keys]
        latest_values = [F.max_by(name, BATCH_ID).alias(name) for name in value_columns]
        return (
            self.revisions(spark)
            .groupBy(*keys)
            .agg(*latest_values)
            .select(*self.schema.names)
        )


def write_once(df: DataFrame, parent: str, name: str) -> bool:
    """Atomically write ``df`` to the Parquet folder ``name`` under ``parent``.

    Return True if it was written, or False if the folder already exists.
    """
    spark = df.sparkSession
    target = f"{parent}/{name}"
    if storage.exists(spark, target):
        return False
    temp_path = storage.make_unique_path(parent, "_draft")
    df.write.parquet(temp_path)
    storage.publish(spark, temp_path, target)
    return True
