"""What is handed to Spark's Kafka connector. Hosts and credentials are made up for the test."""

from __future__ import annotations

import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from payflow.schemas import MESSAGE, RECORD
from payflow.sources.kafka import (
    KafkaTopic,
    PemCredentials,
    from_connector,
    to_connector,
)
from tests.support import utc_time, collect_rows

BOOTSTRAP_SERVERS = "broker.example:9092"


def test_unset_options_use_connector_defaults():
    assert KafkaTopic(BOOTSTRAP_SERVERS, "payments").source_options() == {
        "kafka.bootstrap.servers": BOOTSTRAP_SERVERS,
        "subscribe": "payments",
        "startingOffsets": "latest",
        "maxRecordsPerPartition": "1000000",
    }


def test_source_supports_consumer_group_and_starting_offsets():
    topic = KafkaTopic(
        BOOTSTRAP_SERVERS, "payments", consumer_group="volume", start_at={0: 7, 1: 0}
    )
    assert topic.source_options()["kafka.group.id"] == "volume"
    assert (
        topic.for_another_query("bad").source_options()["kafka.group.id"]
        == "volume-bad"
    )
    assert topic.source_options()["startingOffsets"] == '{"payments": {"0": 7, "1": 0}}'


def test_source_and_sink_options_include_credentials(tmp_path):
    files = [tmp_path / name for name in ("key", "chain", "trusted")]
    for file in files:
        file.write_text(f"made-up {file.name}")
    topic = KafkaTopic(
        BOOTSTRAP_SERVERS, "payments", credentials=PemCredentials.from_files(*files)
    )
    for options in (topic.source_options(), topic.sink_options()):
        assert options["kafka.security.protocol"] == "SSL"
        assert options["kafka.ssl.keystore.key"] == "made-up key"
        assert options["kafka.ssl.keystore.certificate.chain"] == "made-up chain"
        assert options["kafka.ssl.truststore.certificates"] == "made-up trusted"
    assert "made-up key" not in repr(topic)


@pytest.mark.parametrize(
    "fault", [{"servers": ""}, {"topic": ""}, {"start_at": "yesterday"}]
)
def test_rejects_invalid_config(fault):
    with pytest.raises(ValueError):
        KafkaTopic(**{"servers": BOOTSTRAP_SERVERS, "topic": "payments"} | fault)


def test_converts_rows_to_and_from_connector_schema(table):
    connector_schema = (
        "key binary, value binary, partition int, offset long, timestamp timestamp"
    )
    messages_df = from_connector(
        table(connector_schema, [(None, "é".encode(), 3, 9, utc_time("09:00"))])
    )
    assert messages_df.schema == MESSAGE
    assert collect_rows(messages_df) == [(3, 9, utc_time("09:00"), None, "é")]
    records_df = table(RECORD, [("ann", "1"), (None, "2")])
    assert collect_rows(to_connector(records_df)) == [("ann", "1"), (None, "2")]
    ordered_df = to_connector(records_df.withColumn("send_position", F.lit(1)))
    assert collect_rows(ordered_df, "key", "value", "partition") == [
        ("ann", "1", None),
        (None, "2", 0),
    ]


def test_batched_send_preserves_per_key_order_and_resumes_after_failure(
    table, monkeypatch, tmp_path
):
    batches = []
    should_fail = [False, True, False, False]

    def mock_write(_, df):
        if should_fail.pop(0):
            raise InterruptedError("a stop made up for the test")
        assert all(f"/wave={len(batches)}/" in file for file in df.inputFiles())
        batches.append(
            collect_rows(df.select("msg_key", "send_position", F.spark_partition_id()))
        )

    monkeypatch.setattr(KafkaTopic, "write", mock_write)
    keys = ["ann", "bob", None]
    records = [(position, keys[position % 3], "") for position in range(50, 0, -1)]
    outbox_df = table(
        "send_position long, msg_key string, msg_value string", records, files=4
    )
    topic = KafkaTopic(
        BOOTSTRAP_SERVERS,
        "transactions",
        records_per_wave=20,
        sent_folder=f"{tmp_path}/sent",
    )
    with pytest.raises(InterruptedError):
        topic.send_in_order(outbox_df, "outbox")
    for _ in range(2):
        topic.send_in_order(outbox_df, "outbox")

    assert [len(batch) for batch in batches] == [20, 20, 10]
    for key in keys:
        positions = [
            position for batch in batches for k, position, _ in batch if k == key
        ]
        assert positions == sorted(position for position, k, _ in records if k == key)
        assert all(
            len({partition_id for k, _, partition_id in batch if k == key}) == 1
            for batch in batches
        )


# Use Parquet in place of the Kafka connector, since Spark logs their options the same way.
WRITE_WITH_CREDENTIALS_SCRIPT = """
import sys
from payflow.session import build_session
from payflow.sources import kafka

logging = {"enabled": "true", "dir": sys.argv[1], "compress": "false", "rolling.enabled": "false"}
settings = {f"spark.eventLog.{key}": value for key, value in logging.items()}
spark = build_session(settings=settings | {"spark.master": "local[1]"})
options = kafka.KafkaTopic.sink_options
kafka._FORMAT = "parquet"
kafka.KafkaTopic.sink_options = lambda topic: options(topic) | {"path": f"{sys.argv[1]}/sent"}
credentials = kafka.PemCredentials("made-up-key", "made-up-chain", "made-up-trusted")
topic = kafka.KafkaTopic("broker.example:9092", "payments", credentials=credentials)
topic.write(spark.sql("SELECT 'k' AS msg_key, 'v' AS msg_value"))
spark.stop()
"""


def test_private_key_does_not_leak_into_plans_or_event_log(tmp_path):
    command = [sys.executable, "-c", WRITE_WITH_CREDENTIALS_SCRIPT, str(tmp_path)]
    subprocess.run(command, cwd=Path(__file__).parents[2], check=True, timeout=300)
    (event_log,) = (file.read_text() for file in tmp_path.glob("local-*"))
    assert "made-up-chain" in event_log and "made-up-key" not in event_log
