"""Replay a stored table as a sequence of batches to simulate a live feed.

Useful for backfilling through a streaming job, and for checking what a job would have emitted or
dropped. Rows are not modified.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payflow import storage
from payflow.functions.time import utc_date, week_start
from payflow.sources.tables import read_parquet_stream

_DELIVERY = "delivery"
# Keep row groups below Spark's minimum split size so that even a small batch is read in parallel.
_WRITE_OPTIONS = storage.SCRATCH_WRITE_OPTIONS | {"parquet.block.size": str(2 << 20)}


class Replay:
    """A copy of a table, partitioned into batches in one pass and deleted on context exit.

    Batches are named and ordered by the string value of the ``delivery`` expression.
    """

    def __init__(self, rows: DataFrame, delivery: Column) -> None:
        self.spark = rows.sparkSession
        self._schema = rows.schema
        self._folder = storage.make_scratch_path(self.spark, "replay")
        self._waiting, self._inbox = f"{self._folder}/waiting", f"{self._folder}/inbox"
        writer = rows.withColumn(_DELIVERY, delivery).write.options(**_WRITE_OPTIONS)
        writer.parquet(self._waiting, partitionBy=_DELIVERY)
        storage.make_folder(self.spark, self._inbox)
        folders = storage.list_folder(self.spark, self._waiting)
        self.names = [folder.removeprefix(f"{_DELIVERY}=") for folder in folders]

    @classmethod
    def weekly(cls, rows: DataFrame, time: str = "arrived_at") -> Replay:
        """Create one batch per UTC week of ``time``, named by its Monday's date."""
        return cls(rows, utc_date(week_start(time)))

    @classmethod
    def in_order_of(
        cls, rows: DataFrame, time: str = "arrived_at", deliveries: int = 3
    ) -> Replay:
        """Split rows into batches of roughly equal size, ordered by ``time``.

        Rows with equal timestamps share a batch, and null timestamps go in the first batch.
        """
        quantiles = [i / deliveries for i in range(1, deliveries + 1)]
        micros = F.unix_micros(time)
        bounds = rows.agg(F.percentile_approx(micros, quantiles, 100)).first()[0] or []
        bucket = sum(
            (F.when(micros > bound, 1).otherwise(0) for bound in bounds[:-1]), F.lit(1)
        )
        return cls(rows, F.lpad(bucket.cast("string"), len(str(deliveries)), "0"))

    def path(self, name: str) -> str:
        """Return the Parquet folder of an unreleased batch."""
        return f"{self._waiting}/{_DELIVERY}={name}"

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame that reads each batch once it is released."""
        return read_parquet_stream(self.spark, f"{self._inbox}/*", self._schema)

    def releases(self) -> Iterator[str]:
        """Atomically release one batch to the stream per iteration and yield its name."""
        for name in self.names:
            storage.publish(self.spark, self.path(name), f"{self._inbox}/{name}")
            yield name

    def __enter__(self) -> Replay:
        return self

    def __exit__(self, *exc_info: object) -> None:
        storage.discard(self.spark, self._folder)
