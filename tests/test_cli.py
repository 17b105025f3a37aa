"""Every command, run as a user would. Hosts and broken messages are made up for the test."""

from __future__ import annotations

import json
import math
import shlex
from pathlib import Path

import pytest

from payflow.cli import options
from payflow.cli.main import build_parser, main
from payflow.schemas import MESSAGE, TRANSACTION_EVENT
from payflow.session import settings_in_force
from payflow.sources.kafka import KafkaTopic
from tests.support import utc_time, make_message_rows, collect_rows, transaction

SETTLED_PAYMENT_MESSAGE = '{"paymentId":"1","amount":2.00,"status":"Settled","settledAt":"2025-10-01T09:00:00Z"}'
RUN_ARGS = "--checkpoint {tmp}/progress --state-partitions 2"
COUNT_BY_CUSTOMER_QUERY = (
    "SELECT customerId, count(*) AS total_count FROM transactions GROUP BY 1"
)
JSON_SINK_ARGS = "--mode append --columns 'customerId STRING, total_count BIGINT'"


@pytest.fixture
def payflow(spark, tmp_path):
    """Return a CLI runner that replaces ``{tmp}`` with the test's temporary directory."""

    def run_command(line):
        # Commands apply their own defaults to the shared session, so restore it for other tests.
        with settings_in_force(spark, {"spark.sql.session.timeZone": "UTC"}):
            main(shlex.split(line.replace("{tmp}", str(tmp_path))))

    return run_command


@pytest.fixture
def written(spark, tmp_path):
    """Return a function that reads a column's sorted values from ``{tmp}/out``."""

    def read_column(column, format="parquet"):
        rows = collect_rows(spark.read.load(str(tmp_path / "out"), format), column)
        return sorted(value for (value,) in rows)

    return read_column


@pytest.fixture
def payments(feed):
    topic = feed(MESSAGE)
    topic.deliver(
        *make_message_rows(
            SETTLED_PAYMENT_MESSAGE,
            SETTLED_PAYMENT_MESSAGE,
            SETTLED_PAYMENT_MESSAGE.replace("2.00", '"1,50"'),
        )
    )
    return topic.folder


@pytest.fixture
def transactions(feed):
    source = feed(TRANSACTION_EVENT)
    source.deliver(
        transaction(utc_time("09:00"), 5, status="Pending"),
        transaction(utc_time("11:00"), 7),
    )
    return source.folder


def test_quarantined_payments_are_repaired_and_counted_on_next_run(
    payflow, payments, written
):
    volume_command = f"volume --source {payments} --sink {{tmp}}/out --quarantine {{tmp}}/bad {RUN_ARGS}"
    payflow(volume_command)
    for _ in range(2):
        payflow(
            f"repair --quarantine {{tmp}}/bad --sink {payments} --checkpoint {{tmp}}/sent"
        )
    payflow("end-input --checkpoint {tmp}/progress")
    payflow(volume_command)
    assert [json.loads(value)["totalAmount"] for value in written("msg_value")] == [5.5]


def test_recovered_payments_appear_in_live_table(payflow, payments, written):
    payflow(
        f"volume --source {payments} --sink {{tmp}}/o --quarantine {{tmp}}/bad --scale 3 {RUN_ARGS}"
    )
    payflow(
        "recover --quarantine {tmp}/bad --sink {tmp}/r --checkpoint {tmp}/c --table {tmp}/t"
    )
    payflow("export volume-upsert --table {tmp}/t --output {tmp}/out")
    assert written("replayed_amount") == [1.5]


@pytest.mark.parametrize(
    ("line", "column", "expected"),
    [
        (
            "volume-windows --size 20m --step 10m --ignore-resends --finish",
            "total_amount",
            [2, 2],
        ),
        (
            "volume-live --time arrived_at --lateness unlimited",
            "window_start",
            [utc_time("12:00")],
        ),
        ("deduplicate", "amount", [2]),
    ],
)
def test_payment_streams(payflow, payments, written, line, column, expected):
    payflow(f"{line} --source {payments} --output {{tmp}}/out {RUN_ARGS}")
    assert written(column) == expected


@pytest.mark.parametrize(
    ("line", "column", "expected"),
    [
        ("count-changes", "total_count", [2]),
        ("trailing-week --finish", "one_week_total_amount", [7]),
        ("limit-alerts --limit 6.99 --finish", "added_amount", [7]),
        ("overdue-alerts --patience 30m", "deadline_at", [utc_time("09:30")]),
        ("pair-settlements", "amount_change", [2]),
    ],
)
def test_transaction_streams(payflow, transactions, written, line, column, expected):
    payflow(f"{line} --source {transactions} --typed --output {{tmp}}/out {RUN_ARGS}")
    assert written(column) == expected


@pytest.mark.parametrize(
    ("name", "arguments", "column", "expected"),
    [
        ("volume-upsert", f"--source PAYMENTS {RUN_ARGS}", "total_amount", [4]),
        (
            "volume-backfill",
            "--archive {tmp}/a.jsonl --quarantine {tmp}/bad",
            "total_amount",
            [2],
        ),
        ("daily-merge", "--delivery TRANSACTIONS", "total_amount", [12]),
        (
            "state-merge",
            "--delivery TRANSACTIONS --quarantine {tmp}/bad",
            "status",
            ["Settled"],
        ),
    ],
)
def test_maintained_tables(
    payflow,
    payments,
    transactions,
    written,
    tmp_path,
    name,
    arguments,
    column,
    expected,
):
    (tmp_path / "a.jsonl").write_text(SETTLED_PAYMENT_MESSAGE)
    resolved_args = arguments.replace("PAYMENTS", str(payments)).replace(
        "TRANSACTIONS", str(transactions)
    )
    payflow(f"{name} {resolved_args} --table {{tmp}}/table")
    payflow(f"export {name} --table {{tmp}}/table --output {{tmp}}/out")
    assert written(column) == expected


def test_superseded_partition_is_listed_but_not_deleted(payflow, tmp_path, capsys):
    (tmp_path / "a.jsonl").write_text(SETTLED_PAYMENT_MESSAGE)
    for _ in range(2):
        payflow(
            "volume-backfill --archive {tmp}/a.jsonl --quarantine {tmp}/bad --table {tmp}/t"
        )
    payflow("superseded volume-backfill --table {tmp}/t")
    (partition_dir,) = map(Path, capsys.readouterr().out.split())
    assert partition_dir.name == "window_date=2025-10-01" and partition_dir.exists()


def test_synthetic_transactions_produce_daily_totals_end_to_end(payflow, written):
    payflow("generate --outbox {tmp}/outbox")
    path_args = "--outbox {tmp}/outbox --topic {tmp}/topic --rejects {tmp}/bad --output {tmp}/out"
    payflow(f"publish-and-total {path_args} {RUN_ARGS}")
    assert sum(written("total_count", "json")) == 300


@pytest.mark.parametrize(
    ("line", "format"),
    [
        (f"daily --zone Asia/Tokyo --finish {RUN_ARGS}", "json"),
        (f"daily-by-partition --idle-timeout 1m --finish {RUN_ARGS}", "json"),
        (
            f"sql '{COUNT_BY_CUSTOMER_QUERY}' {JSON_SINK_ARGS} --lateness unlimited --finish {RUN_ARGS}",
            "json",
        ),
        (f"sql '{COUNT_BY_CUSTOMER_QUERY}'", "parquet"),
        (f"sql '{COUNT_BY_CUSTOMER_QUERY}' --mode update {RUN_ARGS}", "parquet"),
    ],
)
def test_consumers_read_published_topic(payflow, written, line, format):
    payflow("generate --outbox {tmp}/outbox --count 20")
    payflow("publish --outbox {tmp}/outbox --topic {tmp}/topic --rejects {tmp}/bad")
    payflow(f"{line} --source {{tmp}}/topic --output {{tmp}}/out")
    assert sum(written("total_count", format)) == 40


@pytest.mark.parametrize(
    ("kind", "stored", "column"),
    [
        ("anomalies", "transaction_events", "anomaly_score"),
        ("failure-risk", "transaction_events", "failure_probability"),
        ("load-forecast", "payment_events", "forecast_count"),
        ("segments", "transaction_events", "segment"),
        ("settlement-delay", "transaction_events", "predicted_ms"),
    ],
)
def test_saved_model_scores_new_data(payflow, written, data_root, kind, stored, column):
    training_path, scoring_path = (
        data_root / scale / f"{stored}.parquet" for scale in ("sf0.001", "sf0.01")
    )
    payflow(f"train {kind} --feed {training_path} --model {{tmp}}/model")
    payflow(
        f"score {kind} --feed {scoring_path} --model {{tmp}}/model --output {{tmp}}/out"
    )
    lowest, *_, highest = written(column)
    assert 0 <= lowest < highest < math.inf


def test_archive_assigns_replay_positions(payflow, transactions, written):
    payflow(f"archive --transactions {transactions} --output {{tmp}}/out")
    assert written("replay_position") == [1, 2]


def test_plan_command_prints_result(payflow, data_root, capsys):
    payflow(f"plan daily_totals --data {data_root}/sf0.001")
    assert "total_amount" in capsys.readouterr().out


def test_sql_with_finish_flag_prints_all_rows(payflow, capsys):
    payflow("generate --outbox {tmp}/outbox --count 100")
    payflow("publish --outbox {tmp}/outbox --topic {tmp}/topic --rejects {tmp}/bad")
    query = "SELECT id, count(*) AS n FROM transactions GROUP BY id"
    source_args = "--source {tmp}/topic --max-bytes-per-batch 1000 --lateness unlimited"
    payflow(f"sql '{query}' {source_args} --mode append --finish {RUN_ARGS}")
    assert [json.loads(line)["n"] for line in capsys.readouterr().out.splitlines()] == [
        2
    ] * 100


def test_kafka_url_and_options_are_parsed_into_topic():
    line = "daily --source kafka://a.example:1,b.example:2/tx --consumer-group g --start-at 0:5,1:9"
    args = build_parser().parse_args(
        [*line.split(), "--output", "o", "--checkpoint", "c"]
    )
    assert options.topic(args.source, args) == KafkaTopic(
        "a.example:1,b.example:2",
        "tx",
        "g",
        start_at={0: 5, 1: 9},
        sent_folder="c/sent",
    )


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        (
            f"daily --source {{tmp}} --output o --every soon {RUN_ARGS}",
            "is no duration",
        ),
        (
            f"daily --source {{tmp}} --output o --every 5s --finish {RUN_ARGS}",
            "exclude each other",
        ),
        (
            f"daily --source kafka://a.example:1 --output o {RUN_ARGS}",
            "is not of the form",
        ),
        ("sql 'SELECT 1' --source {tmp} --mode append", "needs a --checkpoint"),
        (
            "publish --outbox o --topic kafka://a.example:1/tx --rejects r",
            "needs a --checkpoint",
        ),
    ],
)
def test_invalid_arguments_exit_with_error_message(payflow, capsys, line, complaint):
    with pytest.raises(SystemExit):
        payflow(line)
    assert complaint in capsys.readouterr().err
