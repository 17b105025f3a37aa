"""Tests for the file, console, memory and callback sinks."""

from __future__ import annotations

import json

import pytest
from pyspark.errors import PySparkException

from payflow import storage
from payflow.schemas import CUSTOMER_COUNT, SchemaMismatchError
from payflow.sinks import BatchLog, CallbackSink, ConsoleSink, FileSink, MemorySink
from tests.support import multiset, collect_multiset, collect_rows


def test_file_sink_enforces_schema(spark, tmp_path):
    sink = FileSink(str(tmp_path / "counts"), CUSTOMER_COUNT)
    assert sink.read(spark).isEmpty()
    sink.write(spark.sql("SELECT 2 AS total_count, 'ann' AS customer_id"))
    with pytest.raises(SchemaMismatchError):
        sink.write(spark.sql("SELECT 'ann' AS customer_id"))
    with pytest.raises(PySparkException):
        sink.write(spark.sql("SELECT '2' AS total_count, 'ann' AS customer_id"))
    assert collect_rows(sink.read(spark)) == [("ann", 2)]


def test_batch_log_deduplicates_batches_and_returns_latest_rows(spark, table, tmp_path):
    log = BatchLog(str(tmp_path / "log"), CUSTOMER_COUNT)
    log.write(table(CUSTOMER_COUNT, [("ann", 1), (None, 1)]), 9)
    for _ in range(2):
        log.write(table(CUSTOMER_COUNT, [(None, 5)]), 10)
    for count in (2, 3):
        log.write(table(CUSTOMER_COUNT, [("ann", count)]))
    assert log.read(spark).count() == 5
    assert collect_multiset(log.latest(spark, ["customer_id"])) == multiset(
        ("ann", 3), (None, 5)
    )


def test_stream_writes_to_memory_and_callback_sinks(feed, new_run):
    source = feed(CUSTOMER_COUNT)
    memory_sink = MemorySink()
    received = []
    source.deliver(("ann", 1))
    callback_sink = CallbackSink(
        lambda batch_df, batch_id: received.append((batch_id, collect_rows(batch_df)))
    )
    for sink in (memory_sink, callback_sink):
        new_run().start(source.stream(), sink).wait()
    assert memory_sink.rows == [("ann", 1)]
    assert received == [(0, [("ann", 1)])]


def test_memory_sink_raises_when_max_rows_exceeded(spark):
    with pytest.raises(OverflowError):
        MemorySink(max_rows=2).write(spark.range(3))


def test_console_sink_does_not_truncate_values(table, capsys):
    ConsoleSink().write(table(CUSTOMER_COUNT, [("ann" * 20, 1)]))
    assert "ann" * 20 in capsys.readouterr().out


def test_console_sink_prints_all_rows_in_batch(feed, new_run, capsys):
    source = feed(CUSTOMER_COUNT)
    source.deliver(*((None, count) for count in range(100)))
    new_run().start(source.stream(), ConsoleSink()).wait()
    printed = [json.loads(line) for line in capsys.readouterr().out.splitlines()]
    assert printed == [
        {"customer_id": None, "total_count": count} for count in range(100)
    ]


def test_interrupted_append_completes_without_duplicates(
    spark, table, tmp_path, monkeypatch
):
    sink = FileSink(str(tmp_path / "counts"), CUSTOMER_COUNT, "json")
    original_publish = storage.publish
    df = table(CUSTOMER_COUNT, [("ann", count) for count in range(3)], files=3)
    publish_calls = []

    def fail_on_second_file(*args):
        publish_calls.append(args)
        if len(publish_calls) == 3:
            raise InterruptedError("a stop made up for the test")
        original_publish(*args)

    monkeypatch.setattr(storage, "publish", fail_on_second_file)
    with pytest.raises(InterruptedError):
        sink.append_once(df, "week/1")
    assert [sink.append_once(df, "week/1") for _ in range(2)] == [False, False]
    assert collect_multiset(sink.read(spark)) == collect_multiset(df)
