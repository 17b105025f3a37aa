"""Tests for publishing and archiving transactions in creation order."""

from __future__ import annotations

import json
import random
from datetime import timedelta

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from payflow.jobs.publish import (
    REJECTED_TRANSACTION,
    publish_transactions,
    read_sorted_archive,
    write_sorted_archive,
)
from payflow.schemas import OUTBOX_TRANSACTION, TRANSACTION_EVENT
from payflow.sinks import FileSink
from payflow.sources.topics import FolderTopic
from tests.support import utc_time, multiset, collect_rows, transaction


def make_output_row(id, status, created_at, customer_id="ann"):
    return (id, customer_id, 1.0, "GBP", status, created_at, None)


def test_records_with_same_key_share_partition_in_send_order(spark, table, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    rejects_sink = FileSink(str(tmp_path / "rejects"), REJECTED_TRANSACTION)
    sorted_batch = [
        ("z", "Settled", utc_time("08:00")),
        ("a", "Pending", utc_time("09:00")),
        ("a", "Failed", utc_time("09:00")),
        ("a", "Failed", utc_time("09:00")),
        (None, "Pending", utc_time("09:00")),
        ("b", "Pending", None),
    ]
    next_batch = [("c", "Pending", utc_time("07:00"))]
    for batch in (sorted_batch[::-1], next_batch):
        outbox_rows = [
            make_output_row(*row, customer_id)
            for row in batch
            for customer_id in ("ann", None)
        ]
        publish_transactions(
            table(OUTBOX_TRANSACTION, outbox_rows, files=2), topic, rejects_sink
        )

    consumed = collect_rows(topic.read(spark).orderBy("msg_offset"))
    for customer_id in ("ann", None):
        customer_records = [
            (partition_id, json.loads(value))
            for partition_id, *_, key, value in consumed
            if key == customer_id
        ]
        assert len({partition_id for partition_id, _ in customer_records}) == 1
        published = [
            (payload["id"], payload["status"]) for _, payload in customer_records
        ]
        assert published == [row[:2] for row in sorted_batch + next_batch]
    assert rejects_sink.read(spark).isEmpty()


def test_unserializable_row_does_not_block_other_rows(spark, table, tmp_path, caplog):
    topic = FolderTopic(str(tmp_path / "topic"))
    rejects_sink = FileSink(str(tmp_path / "rejects"), REJECTED_TRANSACTION)
    rows = [
        make_output_row(id, "Pending", utc_time("09:00"))
        for id in ("fine", "bytes", "far")
    ]
    # The invalid UTF-8 and the far-future timestamp are synthetic edge cases.
    outbox_df = table(OUTBOX_TRANSACTION, rows).withColumns(
        {
            "currency": F.expr("if(id = 'bytes', string(x'C3'), currency)"),
            "settled_at": F.expr(
                "if(id = 'far', timestamp_seconds(300000000000), NULL)"
            ),
        }
    )
    for _ in range(2):
        publish_transactions(outbox_df, topic, rejects_sink)
    published = [
        json.loads(value) for (value,) in collect_rows(topic.read(spark), "msg_value")
    ]
    assert multiset(
        *((payload["id"], payload["settledAt"]) for payload in published)
    ) == multiset(("fine", None), ("far", "+11476-08-15T05:20:00Z"))
    assert collect_rows(rejects_sink.read(spark), "id", "reason") == [
        ("bytes", "invalid_utf8")
    ]
    assert "1 transactions cannot be serialized" in caplog.text


def test_archive_files_are_sorted_with_non_overlapping_ranges(spark, table, tmp_path):
    rng = random.Random(2)
    timestamps = [
        utc_time("00:00") + timedelta(seconds=rng.randrange(9_000))
        for _ in range(80_000)
    ]
    timestamps += [utc_time("01:00")] * 40_000
    archive_dir = tmp_path / "archive"
    write_sorted_archive(
        table(TRANSACTION_EVENT, map(transaction, timestamps), files=4),
        str(archive_dir),
    )

    positions_per_file = [
        pq.read_table(file)["replay_position"].to_pylist()
        for file in archive_dir.rglob("part-*")
    ]
    assert len(positions_per_file) > 4
    assert [
        position for positions in sorted(positions_per_file) for position in positions
    ] == list(range(1, 120_001))
    replayed_df = read_sorted_archive(spark, str(archive_dir)).orderBy(
        "replay_position"
    )
    assert [
        created_at for (created_at,) in collect_rows(replayed_df, "created_at")
    ] == sorted(timestamps)
