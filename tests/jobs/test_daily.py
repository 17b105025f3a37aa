"""The daily jobs. Broken messages are made up for the test."""

from __future__ import annotations

from pathlib import Path

import pytest

from payflow.jobs import daily as jobs
from payflow.jobs.publish import REJECTED_TRANSACTION
from payflow.reports.daily import totals_per_day
from payflow.schemas import (
    MESSAGE,
    OUTBOX_TRANSACTION,
    TRANSACTION_EVENT,
    SchemaMismatchError,
)
from payflow.sinks import FileSink
from payflow.sources.topics import FolderTopic
from payflow.streaming.run import InputAfterEndError
from tests.support import (
    NO_LATENESS,
    utc_time,
    multiset,
    collect_multiset,
    make_transaction_message,
    make_message_rows,
    midnight,
    money,
    collect_rows,
    transaction,
)


def test_daily_insert_writes_one_json_line_per_day(spark, feed, new_run, tmp_path):
    source = feed(MESSAGE)
    run = new_run(lateness=NO_LATENESS)
    output_dir = tmp_path / "daily"
    sink = jobs.daily_json_table(str(output_dir))

    def process_messages(*payloads):
        source.deliver(*make_message_rows(*payloads))
        jobs.start_daily_insert(source.stream(), sink, run).wait()

    process_messages(
        make_transaction_message(utc_time("00:00"), -2.5),
        "prose",
        "{}",
        make_transaction_message(utc_time("23:59:59.999"), 1.005),
    )
    assert sink.read(spark).isEmpty()
    process_messages(make_transaction_message(utc_time("00:00", day=1), "n/a"))
    assert [
        line
        for file in output_dir.glob("*.json")
        for line in file.read_text().splitlines()
    ] == [
        '{"window_start":"2025-10-01 00:00:00","window_end":"2025-10-02 00:00:00",'
        '"total_amount":3.51,"total_count":2}'
    ]
    run.end_input(spark)
    process_messages(make_transaction_message(utc_time("12:00"), 100))

    (output_dir / "part-of-an-unfinished-write.json").write_text('{"total_count":')
    assert collect_multiset(sink.read(spark)) == multiset(
        (midnight(0), midnight(1), money("3.51"), 2),
        (midnight(1), midnight(2), None, 0),
    )


def test_pending_and_settled_events_both_count_without_status_filter(table):
    status_events = [
        transaction(utc_time("09:00"), 3, status=status)
        for status in ("Pending", "Settled")
    ]
    events_df = table(TRANSACTION_EVENT, status_events)
    assert collect_rows(totals_per_day(events_df), "total_amount") == [(money(6),)]
    assert collect_rows(
        totals_per_day(events_df, status="Settled"), "total_amount"
    ) == [(money(3),)]


def test_merge_updates_existing_days_and_skips_duplicate_batch(spark, feed, tmp_path):
    source = feed(TRANSACTION_EVENT)
    table_path = str(tmp_path / "daily")
    first_path = source.deliver(
        transaction(utc_time("09:00"), None), transaction(None, 9)
    )
    second_path = source.deliver(
        transaction(utc_time("10:00"), -2), transaction(utc_time("09:00", day=7), None)
    )
    merged = [
        jobs.merge_daily_totals(spark, batch_path, table_path)
        for batch_path in (first_path, second_path, first_path)
    ]
    assert merged == [True, True, False]
    assert collect_multiset(
        jobs.merged_daily_table(spark, table_path).read()
    ) == multiset(
        (midnight(0), midnight(1), money(2), 1, 2),
        (midnight(7), midnight(8), None, 0, 1),
    )


def test_merge_rejects_schema_mismatch_before_writing(spark, feed, tmp_path):
    batch_path = feed("id string, amount double").deliver(("t", 1.0))
    with pytest.raises(
        SchemaMismatchError, match=r"amount should be decimal\(10,2\), is double"
    ):
        jobs.merge_daily_totals(spark, batch_path, str(tmp_path / "daily"))
    assert not (tmp_path / "daily").exists()


def test_merge_deduplicates_batches_by_normalized_path(spark, feed, tmp_path):
    source = feed(TRANSACTION_EVENT)
    table_path = str(tmp_path / "daily")
    source.deliver(transaction(utc_time("09:00")))
    equivalent_paths = [
        str(source.folder),
        f"file://{source.folder}/",
        f"{source.folder}/../feed-0",
    ]
    merged = [
        jobs.merge_daily_totals(spark, batch_path, table_path)
        for batch_path in equivalent_paths
    ]
    assert merged == [True, False, False]


def test_finished_run_is_idempotent_and_rejects_new_input(
    spark, table, new_run, new_process, tmp_path
):
    topic = FolderTopic(str(tmp_path / "topic"))
    run = new_run()
    sink = jobs.daily_json_table(str(tmp_path / "daily"))
    rejects_sink = FileSink(str(tmp_path / "rejects"), REJECTED_TRANSACTION)

    def publish(day):
        new_process()
        outbox_df = table(
            OUTBOX_TRANSACTION, [{"amount": 2.0, "created_at": utc_time("09:00", day)}]
        )
        jobs.publish_and_aggregate(outbox_df, topic, rejects_sink, sink, run)

    publish(0)
    publish(0)
    assert collect_rows(sink.read(spark), "total_amount") == [(money(2),)]
    with pytest.raises(InputAfterEndError, match="1 rows"):
        publish(1)


def test_backlog_split_across_micro_batches_loses_no_rows(
    spark, feed, new_run, tmp_path
):
    source, run = feed(MESSAGE), new_run()
    sink = jobs.daily_json_table(str(tmp_path / "daily"))
    for amount in (1, 2, 4):
        source.deliver(
            *make_message_rows(make_transaction_message(utc_time("09:00"), amount))
        )
    backlog_df = FolderTopic(str(source.folder), max_bytes_per_batch=1).read_stream(
        spark
    )
    run.finish(spark, lambda: jobs.start_daily_insert(backlog_df, sink, run))
    assert Path(run.checkpoint, "main", "commits", "3").exists()
    assert collect_rows(sink.read(spark), "total_amount") == [(money(7),)]
