"""Shared pytest fixtures."""

from __future__ import annotations

import itertools
import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from payflow import storage
from payflow.streaming.run import StreamRun
from tests.odd_tables import write_edge_case_tables
from tests.support import ParquetFeed


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a non-UTC session to catch time zone dependencies. Failed tasks are retried once."""
    session = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.driver.memory", "4g")
        .config("spark.executorEnv.PYTHONPATH", str(Path(__file__).parents[1]))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    with storage.scratch_space(session):
        yield session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the folder containing the stored feeds at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_data(data_root, tmp_path_factory) -> Path:
    """Return a folder of the stored feeds with edge cases and skew (a third in one group)."""
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_root / "sf0.01", folder)
    return folder


@pytest.fixture
def feed(spark, tmp_path):
    """Return a factory that creates an empty ``ParquetFeed`` with a given schema."""
    counter = itertools.count()
    return lambda schema: ParquetFeed(spark, tmp_path / f"feed-{next(counter)}", schema)


@pytest.fixture
def table(feed):
    """Return a factory for Parquet-backed DataFrames, so that queries run in Spark tasks."""

    def create_table(schema, rows, files=1):
        source, rows = feed(schema), list(rows)
        for file_index in range(files):
            source.deliver(*rows[file_index::files])
        return source.read()

    return create_table


@pytest.fixture
def new_process(monkeypatch):
    """Return a callable that simulates a process restart by clearing the set of written paths."""
    return lambda: monkeypatch.setattr(storage, "_own_paths", set())


@pytest.fixture
def new_run(tmp_path):
    """Return a factory for a ``StreamRun`` with two state partitions and its own checkpoint."""
    counter = itertools.count()

    def create_run(**settings):
        checkpoint = str(tmp_path / f"checkpoint-{next(counter)}")
        return StreamRun(checkpoint, state_partitions=2, **settings)

    return create_run
