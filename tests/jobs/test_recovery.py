"""Replaying mended payments. The broken messages are made up for the test."""

from __future__ import annotations

import pytest

from payflow.codecs.volumes import decode_volumes
from payflow.jobs.recovery import recover_payments
from payflow.jobs.volume import QUARANTINED_MESSAGE, live_volume_table, upsert_volumes
from payflow.plans.volume.queries import payments_repair_replay_job, payments_volume_job
from payflow.schemas import PAYMENT_EVENT
from payflow.sinks import Change
from payflow.sources.topics import FolderTopic
from tests.support import (
    utc_time,
    multiset,
    collect_multiset,
    make_message_rows,
    money,
    make_payment,
)

OUTPUT_COLUMNS = (
    "window_start",
    "total_amount",
    "payment_count",
    "replayed_amount",
    "replayed_count",
)


def make_decimal_comma_message(clock):
    return (
        '{"paymentId":"1","amount":"1,50","customerId":"ann","status":"Settled",'
        f'"settledAt":"2025-10-01T{clock}:00Z"}}'
    )


def test_recovers_each_message_exactly_once_across_failures_and_reruns(
    spark, feed, table, new_run, new_process, tmp_path, monkeypatch
):
    table_path = str(tmp_path / "volumes")
    run = new_run()
    quarantine = feed(QUARANTINED_MESSAGE)
    upsert_volumes(
        table(PAYMENT_EVENT, [make_payment(utc_time("09:01"), 10)]),
        table_path,
        Change("valid"),
    )

    def run_recovery():
        new_process()
        recover_payments(
            quarantine.read(), FolderTopic(str(tmp_path / "replay")), table_path, run
        )
        return collect_multiset(
            live_volume_table(spark, table_path).read(), *OUTPUT_COLUMNS
        )

    def fail_send(*_):
        raise InterruptedError("a stop made up for the test")

    quarantine.deliver(
        *make_message_rows(
            make_decimal_comma_message("09:02"),
            make_decimal_comma_message("09:02"),
            "{cut",
        )
        * 2
    )
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(FolderTopic, "send_once", fail_send)
        run_recovery()
    updated_row = (utc_time("09:00"), money(13), 3, money(3), 2)
    assert run_recovery() == run_recovery() == multiset(updated_row)
    quarantine.deliver(
        *make_message_rows(make_decimal_comma_message("11:00"), partition_id=1)
    )
    assert run_recovery() == multiset(
        updated_row, (utc_time("11:00"), money("1.50"), 1, money("1.50"), 1)
    )


def test_volumes_excluding_replayed_payments_match_published_volumes(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    recovered_df = payments_repair_replay_job(spark, data_dir)
    assert not recovered_df.filter("replayed_count > 0").isEmpty()
    valid_df = recovered_df.filter("payment_count > replayed_count").selectExpr(
        *recovered_df.columns[:3],
        "total_amount - replayed_amount",
        "payment_count - replayed_count",
    )
    assert collect_multiset(valid_df) == collect_multiset(
        decode_volumes(payments_volume_job(spark, data_dir))
    )
