"""Source tables, each stored in a data directory as a ``<name>.parquet`` file or folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from payflow import schemas, storage


@dataclass(frozen=True)
class Table:
    """A named table with a declared schema, supporting batch and streaming reads."""

    name: str
    schema: StructType

    def only(self, *columns: str) -> Table:
        """Return this table projected to the given columns."""
        return Table(self.name, StructType([self.schema[column] for column in columns]))

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return f"{str(data_dir).rstrip('/')}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the whole table as a batch DataFrame."""
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def read_stream(
        self, spark: SparkSession, data_dir: str, max_bytes_per_batch: int | None = None
    ) -> DataFrame:
        """Read the table as a stream: existing files first, then new files as they arrive."""
        return read_parquet_stream(
            spark, self.path(data_dir), self.schema, max_bytes_per_batch
        )


PAYMENT_MESSAGES = Table("payment_messages", schemas.MESSAGE)
TRANSACTION_MESSAGES = Table("transaction_messages", schemas.MESSAGE)
PAYMENT_EVENTS = Table("payment_events", schemas.PAYMENT_EVENT)
TRANSACTION_EVENTS = Table("transaction_events", schemas.TRANSACTION_EVENT)
TRANSACTION_OUTBOX = Table("transaction_outbox", schemas.OUTBOX_TRANSACTION)
ACTIVITY_EVENTS = Table("events", schemas.ACTIVITY_EVENT)

ALL_TABLES = (
    PAYMENT_MESSAGES,
    TRANSACTION_MESSAGES,
    PAYMENT_EVENTS,
    TRANSACTION_EVENTS,
    TRANSACTION_OUTBOX,
    ACTIVITY_EVENTS,
)


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream a Parquet folder, glob or single file. By default, each batch reads all new files."""
    if storage.is_file(spark, path):
        # The file source rejects a plain file path, but accepts a glob matching only that file.
        folder, separator, name = path.rpartition("/")
        path = f"{folder}{separator}{{{name}}}"
    reader = spark.readStream.schema(schema)
    if max_bytes_per_batch is not None:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    return reader.parquet(path)
