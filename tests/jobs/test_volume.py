"""The volume jobs from end to end. Broken messages are made up for the test."""

from __future__ import annotations

from dataclasses import replace
from datetime import UTC, date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from payflow.functions.time import SECOND, TEN_MINUTES
from payflow.jobs import volume as jobs
from payflow.schemas import MESSAGE, PAYMENT_EVENT, VOLUME_WINDOW
from payflow.sinks import BatchLog, FileSink
from payflow.sources.topics import FolderTopic
from tests.support import (
    NO_LATENESS,
    utc_time,
    multiset,
    collect_multiset,
    make_message_rows,
    money,
    make_payment,
    collect_rows,
)

# Example input: id, amount, customer, status and settlement time on 17 October 2025.
EXAMPLE_PAYMENTS = [
    ("1", "10.00", "cust-A", "Settled", "16:00:15"),
    ("2", "5.00", "cust-A", "Settled", "16:05:15"),
    ("3", "2.50", "cust-A", "Settled", "16:08:15"),
    ("3", "2.50", "cust-A", "Pending", "16:09:15"),
    ("4", "12.00", "cust-A", "Settled", "16:11:15"),
    ("5", "15.50", "cust-B", "Settled", "16:01:15"),
    ("6", "20.00", "cust-B", "Settled", "16:06:15"),
    ("7", "8.75", "cust-B", "Settled", "16:09:15"),
    ("8", "30.00", "cust-B", "Settled", "16:12:15"),
]
# Output that consumers expect for that input: customer, total, count, window start and end.
EXAMPLE_WINDOWS = [
    ("cust-A", "17.50", 3, "16:00:00", "16:10:00"),
    ("cust-A", "12.00", 1, "16:10:00", "16:20:00"),
    ("cust-B", "44.25", 3, "16:00:00", "16:10:00"),
    ("cust-B", "30.00", 1, "16:10:00", "16:20:00"),
]
TOTAL_COLUMNS = ("window_start", "total_amount", "payment_count")


def make_payment_message(
    payment_id, amount, customer_id, status, clock, day="2025-10-17"
):
    return (
        f'{{"paymentId":"{payment_id}","amount":{amount},"customerId":"{customer_id}",'
        f'"status":"{status}","settledAt":"{day}T{clock}Z"}}'
    )


def make_settled_message(clock, amount, day="2025-10-01"):
    return make_payment_message("1", amount, "ann", "Settled", clock, day)


def make_volume_record(customer_id, total, count, start, end):
    return (
        f'{{"customerId":"{customer_id}","totalAmount":{total},"count":{count},'
        f'"windowStart":"2025-10-17T{start}Z","windowEnd":"2025-10-17T{end}Z"}}'
    )


def test_windows_are_published_on_close_or_at_end_of_input(
    spark, feed, new_run, tmp_path
):
    source = feed(MESSAGE)
    run = new_run(lateness=NO_LATENESS)
    output = FolderTopic(str(tmp_path / "volumes"))
    quarantine = FileSink(str(tmp_path / "quarantine"), jobs.QUARANTINED_MESSAGE)
    source.deliver(
        *make_message_rows(
            "{cut", *(make_payment_message(*row) for row in EXAMPLE_PAYMENTS)
        )
    )

    def run_and_collect():
        jobs.start_volume_records(source.stream(), output, quarantine, run).wait()
        return collect_multiset(output.read(spark), "msg_key", "msg_value")

    expected = [(make_volume_record(*window),) * 2 for window in EXAMPLE_WINDOWS]
    assert run_and_collect() == multiset(*expected[::2])
    run.end_input(spark)
    assert run_and_collect() == multiset(*expected)
    assert collect_rows(quarantine.read(spark), "msg_value", "reason") == [
        ("{cut", "not_object")
    ]


def test_invalid_message_fails_job_without_quarantine(feed, new_run, tmp_path):
    source = feed(MESSAGE)
    output = FolderTopic(str(tmp_path / "volumes"))
    source.deliver(
        *make_message_rows(
            make_settled_message("09:00:00", 1), '{"status":"Pending","amount":"n/a"}'
        )
    )
    with pytest.raises(StreamingQueryException, match='bad_value.*"msg_offset":1'):
        jobs.start_volume_records(source.stream(), output, None, new_run()).wait()


def test_any_status_advances_watermark_and_late_rows_are_dropped(
    spark, feed, new_run, tmp_path
):
    source = feed(PAYMENT_EVENT)
    run = new_run(lateness=NO_LATENESS)
    output = FileSink(str(tmp_path / "volumes"), VOLUME_WINDOW)

    def resume_job(*rows):
        if rows:
            source.deliver(*rows)
        return jobs.start_closed_volumes(source.stream(), output, run).wait()

    resume_job(
        make_payment(utc_time("09:01"), 1),
        make_payment(utc_time("09:10"), status="Pending"),
    )
    assert collect_rows(output.read(spark), *TOTAL_COLUMNS) == [
        (utc_time("09:00"), money(1), 1)
    ]
    job = resume_job(
        make_payment(utc_time("09:09:59"), 2), make_payment(utc_time("09:15"), 4)
    )
    assert (job.rows_read(), job.late_groups_dropped()) == (2, 1)
    resume_job(
        make_payment(utc_time("09:11"), None), make_payment(utc_time("09:20"), 8)
    )
    assert resume_job().rows_read() == 0
    assert collect_multiset(output.read(spark), *TOTAL_COLUMNS) == multiset(
        (utc_time("09:00"), money(1), 1), (utc_time("09:10"), money(4), 2)
    )


def test_first_batch_rows_are_never_late(spark, feed, new_run, tmp_path):
    source = feed(PAYMENT_EVENT)
    output = FileSink(str(tmp_path / "volumes"), VOLUME_WINDOW)
    window_starts = [datetime(year, 1, 1, tzinfo=UTC) for year in (1901, 1969, 1970)]
    source.deliver(
        *(make_payment(start + SECOND) for start in window_starts),
        make_payment(utc_time("09:00")),
    )
    jobs.start_closed_volumes(
        source.stream(), output, new_run(lateness=NO_LATENESS)
    ).wait()
    assert collect_multiset(output.read(spark), *TOTAL_COLUMNS) == multiset(
        *((start, 1, 1) for start in window_starts)
    )


def test_running_job_updates_open_windows_until_they_close(
    spark, feed, new_run, tmp_path
):
    source = feed(MESSAGE)
    run = new_run(lateness=TEN_MINUTES, every=SECOND / 10)
    output = BatchLog(str(tmp_path / "updates"), jobs.LIVE_VOLUME_WINDOW)
    late_sink = BatchLog(str(tmp_path / "late"), PAYMENT_EVENT)
    with jobs.start_provisional_volumes(
        source.stream(), output, run, late=late_sink
    ) as job:
        for clock, amount in [
            ("09:01:00", 1),
            ("09:02:00", 2),
            ("09:25:00", 4),
            ("09:03:00", 8),
        ]:
            source.deliver(*make_message_rows(make_settled_message(clock, amount)))
            job.catch_up()
    assert collect_rows(
        output.revisions(spark).orderBy("batch_id"), *TOTAL_COLUMNS
    ) == [
        (utc_time("09:00"), money(1), 1),
        (utc_time("09:00"), money(3), 2),
        (utc_time("09:20"), money(4), 1),
    ]
    assert collect_rows(late_sink.read(spark), "settled_at", "amount") == [
        (utc_time("09:03"), money(8))
    ]


def test_pre_epoch_watermark_closes_windows(spark, feed, new_run, tmp_path):
    source = feed(PAYMENT_EVENT)
    run = new_run(lateness=NO_LATENESS)
    output = FileSink(str(tmp_path / "volumes"), VOLUME_WINDOW)
    earlier, later = (datetime(1969, 6, day, tzinfo=UTC) for day in (1, 5))
    for batch in (
        [make_payment(earlier, 1), make_payment(later, 2)],
        [make_payment(earlier, 4)],
    ):
        source.deliver(*batch)
        jobs.start_closed_volumes(source.stream(), output, run).wait()
        assert collect_rows(output.read(spark), *TOTAL_COLUMNS) == [
            (earlier, money(1), 1)
        ]


def test_unrounded_amounts_are_summed_and_written_exactly(
    spark, feed, new_run, tmp_path
):
    nines = "9" * 18
    smallest_unit = "0." + "0" * 17 + "1"
    amounts_by_total = {
        "3.505": ["1.005", "2.50"],
        "36.40": ["18", "1840e-2"],
        "1200": ["1.2E3", "null"],
        "0": ["null"],
        "0.000": ["-1.250", '"1.25"', "-0"],
        "-0.75": ["-1", "0.25"],
        "-3.0": ["-1.5", "-1.5"],
        f"-{smallest_unit}": ["-1e-18"],
        f"{nines}999.{'9' * 15}000": [f"{nines}.{nines}"] * 1_000,
    }
    rejection_reasons = {
        "1e18": "bad_value",
        "1e-19": "inexact_amount",
        f"{smallest_unit}0": "inexact_amount",
    }
    payments = [
        (amount, total)
        for total, amounts in amounts_by_total.items()
        for amount in amounts
    ]
    payments += [(amount, "refused") for amount in rejection_reasons]
    source = feed(MESSAGE)
    run = new_run()
    output = FolderTopic(str(tmp_path / "volumes"))
    source.deliver(
        *make_message_rows(
            *(
                make_payment_message("1", *payment, "Settled", "09:00:00")
                for payment in payments
            )
        )
    )
    quarantine = FileSink(str(tmp_path / "quarantine"), jobs.QUARANTINED_MESSAGE)
    run.end_input(spark)
    jobs.start_volume_records(source.stream(), output, quarantine, run, scale=18).wait()

    expected = [
        make_volume_record(
            total, total, len(amounts_by_total[total]), "09:00:00", "09:10:00"
        )
        for total in amounts_by_total
    ]
    assert collect_multiset(output.read(spark), "msg_value") == multiset(*zip(expected))
    assert collect_multiset(quarantine.read(spark), "reason") == multiset(
        *zip(rejection_reasons.values())
    )


def test_upserts_update_old_windows_and_are_idempotent_on_replay(
    spark, feed, new_run, tmp_path
):
    source = feed(PAYMENT_EVENT)
    run = new_run()
    path = str(tmp_path / "volumes")
    late_payment = make_payment(
        utc_time("09:02"), 2, None, arrived_at=utc_time("08:00", day=9)
    )
    for batch in (
        [
            make_payment(utc_time("09:01"), 1, None),
            make_payment(utc_time("09:00", day=8), 4),
        ],
        [late_payment],
    ):
        source.deliver(*batch)
        jobs.start_volume_upserts(source.stream(), path, run).wait()

    # Simulate a crash after writing the last batch but before committing it to the checkpoint.
    for commit in Path(run.checkpoint, "main", "commits").glob("*1*"):
        commit.unlink()
    run_with_uri = replace(run, checkpoint=f"file://{run.checkpoint}/")
    restarted_job = jobs.start_volume_upserts(
        source.stream(), path, run_with_uri
    ).wait()
    assert restarted_job.queries[0].lastProgress.batchId == 1
    assert collect_multiset(
        jobs.live_volume_table(spark, path).read(), *TOTAL_COLUMNS, "last_arrived_at"
    ) == multiset(
        (utc_time("09:00"), money(3), 2, utc_time("08:00", day=9)),
        (utc_time("09:00", day=8), money(4), 1, utc_time("09:00", day=8)),
    )


def test_new_checkpoint_at_reused_path_does_not_skip_batches(
    spark, feed, new_run, tmp_path
):
    run, path = new_run(), str(tmp_path / "volumes")
    for amount in (1, 2):
        source = feed(PAYMENT_EVENT)
        source.deliver(make_payment(utc_time("09:00"), amount))
        jobs.start_volume_upserts(source.stream(), path, run).wait()
        Path(run.checkpoint).rename(tmp_path / f"archived-{amount}")
    assert collect_rows(jobs.live_volume_table(spark, path).read(), "total_amount") == [
        (money(3),)
    ]


def test_backfill_overwrites_only_target_dates(spark, tmp_path):
    path = str(tmp_path / "volumes")
    quarantine = FileSink(str(tmp_path / "quarantine"), jobs.QUARANTINED_LINE)

    def backfill(name, lines, date_range=None):
        (tmp_path / name).write_text("\n".join(lines))
        jobs.backfill_volumes(spark, str(tmp_path / name), path, quarantine, date_range)
        return collect_multiset(jobs.volume_table(spark, path).read(), *TOTAL_COLUMNS)

    initial_lines = [
        make_settled_message("09:00:00", 1),
        "{cut",
        make_settled_message("09:00:00", 2, "2025-10-02"),
    ]
    assert backfill("both.jsonl", initial_lines) == backfill(
        "both.jsonl", initial_lines
    )
    corrected_lines = [make_settled_message("11:00:00", 5, "2025-10-02")] * 2
    expected = multiset(
        (utc_time("09:00"), money(1), 1), (utc_time("11:00", day=1), money(10), 2)
    )
    assert backfill("second.jsonl", corrected_lines) == expected
    mixed_date_lines = [*corrected_lines, make_settled_message("23:59:00", 7)]
    assert (
        backfill("again.jsonl", mixed_date_lines, (date(2025, 10, 2),) * 2) == expected
    )

    ((file_name, reason, line),) = collect_rows(quarantine.read(spark))
    assert (Path(file_name).name, reason, line) == ("both.jsonl", "not_object", "{cut")
