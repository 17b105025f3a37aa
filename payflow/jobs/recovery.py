"""Jobs that repair quarantined payments, republish each once, and aggregate them."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payflow import storage
from payflow.codecs.payments import decode_payments
from payflow.codecs.repairs import repair_payments
from payflow.jobs.volume import start_volume_upserts
from payflow.schemas import RECORD, TEXT, build_schema
from payflow.sinks.commits import CommitStore
from payflow.sources.topics import Topic
from payflow.streaming.run import StreamRun

_LEDGER_SCHEMA = build_schema(RECORD, origin=TEXT)


def get_ledger_path(run: StreamRun) -> str:
    """Return the path of the repaired-message ledger in the job's checkpoint directory."""
    return f"{run.checkpoint}/mended"


def resend_repaired(
    quarantined: DataFrame,
    topic: Topic,
    ledger_path: str,
    ignored_fields: Collection[str] = (),
) -> None:
    """Republish each repairable quarantined message once, with its original key.

    The quarantine is not modified. Messages are committed to the ledger before they are sent, so a
    rerun completes an interrupted send and never reprocesses the same partition and offset.
    """
    ledger = CommitStore(quarantined.sparkSession, ledger_path)

    def send_part(part: str) -> None:
        topic.send_once(ledger.read_parts([part], RECORD), part)

    version = ledger.latest_number()
    parts = ledger.note(version).get("parts", [])
    if parts:
        send_part(parts[-1])

    sent = ledger.read_parts(parts, _LEDGER_SCHEMA)
    unsent = quarantined.withColumn("origin", _build_origin_key()).join(
        sent, "origin", "left_anti"
    )
    repaired = repair_payments(unsent, ignored_fields).filter(
        F.isnotnull("repaired_value")
    )
    repaired = repaired.select(
        "msg_key", F.col("repaired_value").alias("msg_value"), "origin"
    )
    part = ledger.add_part(repaired.dropDuplicates(["origin"]))
    if parts and ledger.read_parts([part], RECORD).isEmpty():
        storage.discard(ledger.spark, ledger.part_path(part))
        return
    ledger.commit(version + 1, {"parts": [*parts, part]})
    send_part(part)


def recover_payments(
    quarantined: DataFrame,
    replay_topic: Topic,
    table_path: str,
    run: StreamRun,
    ignored_fields: Collection[str] = (),
) -> None:
    """Publish repaired payments to a dedicated topic and upsert them into a live volume table.

    The table reports them as each window's replayed share. The topic must be read from the earliest
    offset, and no other job may write to the table concurrently. Reruns are idempotent.
    """
    resend_repaired(quarantined, replay_topic, get_ledger_path(run), ignored_fields)
    payments = decode_payments(replay_topic.read_stream(quarantined.sparkSession))
    start_volume_upserts(payments, table_path, run, replayed=True).wait()


def _build_origin_key() -> Column:
    """Build a partition:offset key, hashing arrival time and content if the offset is null."""
    content = F.struct(F.unix_micros("arrived_at").alias("arrived_at"), *RECORD.names)
    offset = F.coalesce(F.col("msg_offset").cast(TEXT), F.sha2(F.to_json(content), 256))
    return F.concat_ws(":", "partition_id", offset)
