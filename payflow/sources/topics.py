"""The topic interface for keyed text records, and a file-backed implementation."""

from __future__ import annotations

from abc import abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from payflow import storage
from payflow.schemas import MESSAGE, RECORD, LONG
from payflow.sinks import FileSink, Sink
from payflow.sources.tables import read_parquet_stream

SEND_POSITION = "send_position"


class Topic(Sink):
    """A sink for ``msg_key``, ``msg_value`` records that can be read back as a stream."""

    def for_another_query(self, name: str) -> Topic:
        """Return this topic configured for an additional query in the same job."""
        return self

    @abstractmethod
    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic, with partition, offset and record timestamp."""

    @abstractmethod
    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Read the topic's messages as a stream."""

    @abstractmethod
    def send_once(self, records: DataFrame, write_id: str) -> None:
        """Publish records unless a send with this ``write_id`` has already completed."""

    @abstractmethod
    def send_in_order(self, records: DataFrame, write_id: str) -> None:
        """Like ``send_once``, with each key's records in one partition in ``send_position`` order.

        Positions must be contiguous from 1. A retry resumes where the interrupted call stopped.
        """


@dataclass(frozen=True)
class FolderTopic(Topic):
    """A topic backed by Parquet files, for archiving and for running without a broker.

    Order within a partition is defined by ``msg_offset``, not file layout, so even a hot key can
    be written and read by many tasks. Records from unordered writes have a null offset.
    """

    path: str
    partitions: int = 12
    max_bytes_per_batch: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        return self._files.read(spark)

    def read_stream(self, spark: SparkSession) -> DataFrame:
        return read_parquet_stream(spark, self.path, MESSAGE, self.max_bytes_per_batch)

    def write(self, df: DataFrame, batch_id: int | None = None) -> None:
        self._files.write(self._as_messages(df, F.lit(None)), batch_id)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return self._files.writer(self._as_messages(stream, F.lit(None)))

    def send_once(self, records: DataFrame, write_id: str) -> None:
        self._files.append_once(self._as_messages(records, F.lit(None)), write_id)

    def send_in_order(self, records: DataFrame, write_id: str) -> None:
        offset = F.col(SEND_POSITION) + self._last_offset(records.sparkSession)
        messages = self._as_messages(records, offset)
        self._files.append_once(
            messages.sortWithinPartitions("partition_id", "msg_offset"), write_id
        )

    @property
    def _files(self) -> FileSink:
        return FileSink(self.path, MESSAGE)

    def _last_offset(self, spark: SparkSession) -> int:
        if not storage.exists(spark, self.path):
            return 0
        return self.read(spark).agg(F.max("msg_offset")).first()[0] or 0

    def _as_messages(self, records: DataFrame, offset: Column) -> DataFrame:
        return records.select(
            F.pmod(F.xxhash64("msg_key"), F.lit(self.partitions)).alias("partition_id"),
            offset.cast(LONG).alias("msg_offset"),
            F.current_timestamp().alias("arrived_at"),
            *RECORD.names,
        )
