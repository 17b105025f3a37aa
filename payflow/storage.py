"""Shared file system utilities, and scratch tables that survive executor loss.

Paths are resolved through the session's Hadoop configuration, so any file system Spark can read
and write is supported. All deletes in the library go through this module, which only deletes
paths created by the current process.
"""

from __future__ import annotations

import atexit
import functools
import itertools
import json
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Dictionary encoding adds significant write time, which does not pay off for short-lived data.
SCRATCH_WRITE_OPTIONS = {"parquet.enable.dictionary": "false"}

_own_paths: set[str] = set()
_scratch_space: ContextVar[list[str]] = ContextVar("scratch_space")


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the normalized, fully qualified form of ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.isFile(hadoop_path)


def is_mounted(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is on an OS-mounted file system, such as a local disk or NFS."""
    return _resolve(spark, path)[0].getUri().getScheme() == "file"


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a folder."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def input_files_fit_in(rows: DataFrame, max_bytes: int) -> bool:
    """Return whether ``rows`` has input files and they total at most ``max_bytes``."""
    paths = [unquote(uri) for uri in rows.inputFiles()]
    sizes = (size_in_bytes(rows.sparkSession, path) for path in paths)
    return bool(paths) and all(
        total <= max_bytes for total in itertools.accumulate(sizes)
    )


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names in a folder, excluding those Spark treats as hidden."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    fs.mkdirs(hadoop_path)


def publish(spark: SparkSession, draft: str, target: str) -> None:
    """Rename a staged file or folder to its final path. Never overwrites an existing target."""
    fs, hadoop_path = _resolve(spark, target)
    if fs.exists(hadoop_path) or not fs.rename(_resolve(spark, draft)[1], hadoop_path):
        raise FileExistsError(f"could not publish {draft} as {target}")
    _own_paths.discard(draft)


def write_json_atomic(spark: SparkSession, path: str, content: Any) -> None:
    """Atomically create a small JSON file, so readers never see a partial write."""
    temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve(spark, temp_path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(json.dumps(content, sort_keys=True).encode())
    publish(spark, temp_path, path)
    _own_paths.add(path)


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return json.loads(bytes(stream.readAllBytes()))


def make_unique_path(parent: str, label: str) -> str:
    """Return a unique path under ``parent`` and register it as owned by this process."""
    path = f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"
    _own_paths.add(path)
    return path


def discard(spark: SparkSession, path: str) -> None:
    """Delete a file or folder if this process owns it; otherwise do nothing."""
    if path in _own_paths:
        fs, hadoop_path = _resolve(spark, path)
        fs.delete(hadoop_path, True)
        _own_paths.remove(path)


def make_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the cluster's shared folder for intermediate results."""
    path = make_unique_path(_shared_folder(spark), label)
    _scratch_space.get([]).append(path)
    return path


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch paths that this thread created inside the block.

    DataFrames may read lazily from these paths, so consume or write them before the block exits.
    """
    created_paths: list[str] = []
    token = _scratch_space.set(created_paths)
    try:
        yield
    finally:
        _scratch_space.reset(token)
        for path in created_paths:
            discard(spark, path)


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return _get_local_scratch_folder()


@functools.cache
def _get_local_scratch_folder() -> str:
    folder = tempfile.mkdtemp(prefix="payflow-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def materialize(rows: DataFrame, label: str = "table") -> DataFrame:
    """Write ``rows`` to the shared folder and return a DataFrame that reads them back.

    Use for results that are read several times. Unlike a cache, the table survives executor loss.
    """
    return _written(rows, make_scratch_path(rows.sparkSession, label))


@contextmanager
def materialized(rows: DataFrame, label: str = "table") -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the table when the block exits."""
    path = make_scratch_path(rows.sparkSession, label)
    try:
        yield _written(rows, path)
    finally:
        discard(rows.sparkSession, path)


def _written(rows: DataFrame, path: str) -> DataFrame:
    rows.write.options(**SCRATCH_WRITE_OPTIONS).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
