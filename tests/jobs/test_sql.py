"""Tests for running user-supplied SQL on the transaction topic."""

from __future__ import annotations

from datetime import UTC, datetime

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from payflow.jobs.sql import json_table, start_select
from payflow.schemas import MESSAGE, SchemaMismatchError
from payflow.sinks import MemorySink
from tests.support import (
    NO_LATENESS,
    utc_time,
    multiset,
    collect_multiset,
    make_transaction_message,
    make_message_rows,
    money,
)

HOURLY_SETTLED_QUERY = """
    SELECT window.start AS hour, sum(amount) AS total FROM transactions
    WHERE status = 'Settled' GROUP BY window(createdAt, '1 hour')
"""
HOURLY_SCHEMA = "hour TIMESTAMP, total DECIMAL(38, 2)"
PRE_EPOCH_TIMESTAMP = datetime(1969, 7, 20, 20, tzinfo=UTC)


@pytest.mark.parametrize(
    ("statement", "mode", "expected"),
    [
        ("SELECT id FROM transactions WHERE status = 'Settled'", "append", [("b",)]),
        (
            "SELECT customerId, count(*) AS n, count(id) AS ids FROM transactions GROUP BY 1",
            "update",
            [("ann", 3, 2)],
        ),
        (
            "SELECT sum(abs(amount)) AS sum FROM transactions GROUP BY window(createdAt, '1 day')",
            "append",
            [(money(3),)],
        ),
    ],
    ids=["filter", "running_counts", "closed_days"],
)
def test_sql_runs_as_streaming_query(feed, new_run, statement, mode, expected):
    source = feed(MESSAGE)
    source.deliver(
        *make_message_rows(
            make_transaction_message(
                utc_time("09:00"), 1, id="a", customerId="ann", status="settled"
            ),
            make_transaction_message(
                utc_time("10:00"), -2, id="b", customerId="ann", status="Settled"
            ),
            make_transaction_message(utc_time("09:00", day=1), 4, customerId="ann"),
        )
    )
    sink = MemorySink()
    run = new_run(lateness=NO_LATENESS)
    start_select(source.stream(), statement, sink, run, mode=mode).wait()
    assert sink.rows == expected


@pytest.mark.parametrize(
    ("lateness", "before_the_end", "nine_o_clock"), [(None, 0, 5), (NO_LATENESS, 1, 1)]
)
def test_emits_each_window_exactly_once_by_end_of_input(
    spark, feed, new_run, tmp_path, lateness, before_the_end, nine_o_clock
):
    source = feed(MESSAGE)
    run = new_run(lateness=lateness)
    sink = json_table(str(tmp_path / "hours"), HOURLY_SCHEMA)

    def start_job():
        return start_select(source.stream(), HOURLY_SETTLED_QUERY, sink, run)

    source.deliver(
        *make_message_rows(
            make_transaction_message(utc_time("09:00"), 1, status="Settled"),
            make_transaction_message(utc_time("10:00"), 9),
        )
    )
    start_job().wait()
    assert sink.read(spark).count() == before_the_end
    next_batch = [
        make_transaction_message(utc_time(time), amount, status="Settled")
        for time, amount in [("10:30", 2), ("09:30", 4)]
    ]
    source.deliver(*make_message_rows(*next_batch))
    run.finish(spark, start_job)
    start_job().wait()
    assert collect_multiset(sink.read(spark)) == multiset(
        (utc_time("09:00"), nine_o_clock), (utc_time("10:00"), 2)
    )


def test_pre_epoch_rows_are_aggregated_quarantined_or_rejected(spark, feed, new_run):
    source = feed(MESSAGE)
    totals_sink = MemorySink()
    pre_epoch_sink = MemorySink()
    source.deliver(
        *make_message_rows(
            make_transaction_message(PRE_EPOCH_TIMESTAMP, 3, status="Settled")
        )
    )

    def run_query(lateness, **sinks):
        run = new_run(lateness=lateness)
        run.end_input(spark)
        start_select(
            source.stream(), HOURLY_SETTLED_QUERY, totals_sink, run, **sinks
        ).wait()

    run_query(None)
    run_query(NO_LATENESS, too_early=pre_epoch_sink)
    assert (
        [row.total for row in totals_sink.rows]
        == [row.amount for row in pre_epoch_sink.rows]
        == [3]
    )
    with pytest.raises(StreamingQueryException, match="before 1970"):
        run_query(NO_LATENESS)


@pytest.mark.parametrize(
    "columns", ["hour TIMESTAMP", "hour BOOLEAN, total DECIMAL(38, 2)"]
)
def test_rejects_sink_schema_mismatch_before_writing(feed, new_run, tmp_path, columns):
    sink = json_table(str(tmp_path / "hours"), columns)
    with pytest.raises((SchemaMismatchError, AnalysisException)):
        start_select(feed(MESSAGE).stream(), HOURLY_SETTLED_QUERY, sink, new_run())
    assert [path.name for path in tmp_path.iterdir()] == ["feed-0"]
