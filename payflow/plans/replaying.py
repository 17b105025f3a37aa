"""Shared helpers for streaming plans: scratch checkpoints, sinks and source table replay."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from payflow import storage
from payflow.sinks import BatchLog, FileSink
from payflow.sources.replay import Replay
from payflow.sources.tables import Table
from payflow.streaming.run import StreamRun

NO_LATENESS = timedelta(0)

_INPUT_BYTES_PER_STATE_PARTITION = 256 << 20
_BATCH_BYTES_PER_CORE = 512 << 20


def create_scratch_run(
    spark: SparkSession,
    data_dir: str,
    *tables: Table,
    lateness: timedelta | None = None,
    every: timedelta | None = None,
) -> StreamRun:
    """Create a ``StreamRun`` with a new checkpoint, sized for the given tables.

    Adaptive query execution cannot repartition streaming state, so the partition count is derived
    from the input size.
    """
    input_bytes = sum(
        storage.size_in_bytes(spark, table.path(data_dir)) for table in tables
    )
    num_cores = spark.sparkContext.defaultParallelism
    num_partitions = max(num_cores, input_bytes // _INPUT_BYTES_PER_STATE_PARTITION)
    return StreamRun(
        storage.make_scratch_path(spark, "checkpoint"), lateness, every, num_partitions
    )


def create_scratch_file_sink(
    spark: SparkSession, schema: StructType, label: str = "output"
) -> FileSink:
    """Create an empty file sink in a scratch directory."""
    return FileSink(storage.make_scratch_path(spark, label), schema)


def create_scratch_batch_log(spark: SparkSession, schema: StructType) -> BatchLog:
    """Create an empty batch log in a scratch directory."""
    return BatchLog(storage.make_scratch_path(spark, "output"), schema)


def run_windows_over_tables(
    spark: SparkSession,
    data_dir: str,
    window_fn: Callable[..., DataFrame],
    *tables: Table,
) -> DataFrame:
    """Stream the tables' source files through ``window_fn(*streams, clock)`` to end of input."""
    run = create_scratch_run(spark, data_dir, *tables)
    max_batch_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    windowed_df = window_fn(
        *(table.read_stream(spark, data_dir, max_batch_bytes) for table in tables),
        run.clock,
    )
    sink = create_scratch_file_sink(spark, windowed_df.schema)
    run.finish(spark, lambda: run.start(windowed_df, sink))
    return sink.read(spark)


def replay_windows(
    spark: SparkSession,
    data_dir: str,
    window_fn: Callable[..., DataFrame],
    table: Table,
) -> DataFrame:
    """Replay a table in arrival order through ``window_fn(stream, clock)`` to end of input."""
    run = create_scratch_run(spark, data_dir, table)
    with Replay.in_order_of(table.read(spark, data_dir)) as replay:
        windowed_df = window_fn(replay.stream(), run.clock)
        sink = create_scratch_file_sink(spark, windowed_df.schema)
        run.play(replay, lambda _: run.start(windowed_df, sink), ends=True)
    return sink.read(spark)


def replay_updates(
    spark: SparkSession,
    data_dir: str,
    transform_fn: Callable[[DataFrame], DataFrame],
    table: Table,
) -> DataFrame:
    """Replay a table in arrival order through ``transform_fn(stream)`` and return all updates."""
    run = create_scratch_run(spark, data_dir, table)
    with Replay.in_order_of(table.read(spark, data_dir)) as replay:
        updates_df = transform_fn(replay.stream())
        sink = create_scratch_batch_log(spark, updates_df.schema)
        run.play(
            replay, lambda _: run.start(updates_df, sink, mode="update"), ends=False
        )
    return sink.read(spark)
