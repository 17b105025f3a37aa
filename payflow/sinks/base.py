"""The sink interface, and the sinks that need no storage."""

from __future__ import annotations

import sys
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

_CONSOLE_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


class Sink(ABC):
    """A destination that a job is given from outside, so that the same job runs anywhere."""

    @abstractmethod
    def write(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Add rows. Only a stream gives a ``batch_id``, and after a failure the same one again."""

    def fitted(self, rows: DataFrame) -> DataFrame:
        """The rows as this sink would keep them. Raises if their columns do not fit it."""
        return rows

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """A writer that sends the stream here."""
        return stream.writeStream.foreachBatch(self.write)


@dataclass(frozen=True)
class CallbackSink(Sink):
    """Hands each batch and its id to a function of the caller's, at least once."""

    callback: Callable[[DataFrame, int | None], object]

    def write(self, rows: DataFrame, batch_id: int | None = None) -> None:
        self.callback(rows, batch_id)


@dataclass(frozen=True)
class ConsoleSink(Sink):
    """Prints every row as a line of JSON, holding one partition of the result at a time."""

    def write(self, rows: DataFrame, batch_id: int | None = None) -> None:
        lines = rows.select(F.to_json(F.struct("*"), _CONSOLE_JSON_OPTIONS))
        for (line,) in lines.toLocalIterator():
            print(line)
        sys.stdout.flush()


@dataclass(frozen=True)
class MemorySink(Sink):
    """Gathers rows in a list, for tests and small results. More than ``max_rows`` is an error."""

    max_rows: int = 100_000
    rows: list[Row] = field(default_factory=list, init=False)

    def write(self, rows: DataFrame, batch_id: int | None = None) -> None:
        self.rows.extend(rows.take(self.max_rows + 1 - len(self.rows)))
        if len(self.rows) > self.max_rows:
            raise OverflowError(
                f"over {self.max_rows} rows; write them to files instead"
            )


def drain(batch: DataFrame) -> None:
    """Run a micro-batch without keeping its rows.

    A sink that has already seen a batch must still do this, because the stream's own state is
    only saved while the batch is computed.
    """
    batch.write.format("noop").mode("append").save()
