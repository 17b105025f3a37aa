"""Plans that decode, encode, publish and inspect payment and transaction JSON messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payflow import storage
from payflow.codecs import payments
from payflow.codecs.repairs import repair_payments
from payflow.jobs import publish, sql
from payflow.jobs.volume import QUARANTINED_MESSAGE
from payflow.operators.ordered import OrderedRows
from payflow.plans.replaying import create_scratch_file_sink
from payflow.reports import topics
from payflow.schemas import PAYMENT, TRANSACTION
from payflow.sources.tables import (
    PAYMENT_EVENTS,
    PAYMENT_MESSAGES,
    TRANSACTION_EVENTS,
    TRANSACTION_MESSAGES,
    TRANSACTION_OUTBOX,
)
from payflow.sources.topics import FolderTopic

# Extra fields that upstream producers are known to add. They do not change a payment's meaning.
HARMLESS_FIELDS = ("channel", "memo", "previous")

_POSITION_COLUMNS = ("partition_id", "msg_offset")


def decode_payments_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode messages that conform to the payment schema into typed rows."""
    decoded_df = payments.decode_payments(PAYMENT_MESSAGES.read(spark, data_dir))
    return decoded_df.select(*_POSITION_COLUMNS, *PAYMENT.names)


def payments_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine payment messages that fail strict decoding, recording the reason for repair."""
    quarantine_sink = create_scratch_file_sink(spark, QUARANTINED_MESSAGE, "quarantine")
    quarantine_sink.write(
        payments.invalid_payments(PAYMENT_MESSAGES.read(spark, data_dir))
    )
    return quarantine_sink.read(spark).select(*_POSITION_COLUMNS, "reason", "msg_value")


def payments_quarantine_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all invalid payment messages, each with a replayable payload if safely repairable."""
    invalid_df = payments.invalid_payments(PAYMENT_MESSAGES.read(spark, data_dir))
    repaired_df = repair_payments(invalid_df, HARMLESS_FIELDS)
    return repaired_df.select(*_POSITION_COLUMNS, "reason", "repairs", "repaired_value")


def payment_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract payment event times from settlement time, falling back to the record timestamp."""
    event_times_df = payments.with_event_times(PAYMENT_MESSAGES.read(spark, data_dir))
    return event_times_df.select(*_POSITION_COLUMNS, "event_time_ms", "time_source")


def encode_payments_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize typed payments to the volume job's JSON input format, for replay to a topic."""
    payments_df = PAYMENT_EVENTS.read(spark, data_dir)
    return payments_df.select(
        "payment_id", payments.PAYMENT_JSON.encode().alias("msg_value")
    )


def decode_transactions_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the transaction topic as the typed SQL view ``transactions`` and return all rows."""
    sql.register_transactions(TRANSACTION_MESSAGES.read(spark, data_dir))
    return spark.sql(f"SELECT * FROM {sql.TRANSACTIONS}").select(
        *_POSITION_COLUMNS, *TRANSACTION.names
    )


def transaction_decode_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the messages and fields that lenient decoding drops before aggregation, per day."""
    return topics.decode_losses(TRANSACTION_MESSAGES.read(spark, data_dir))


def topic_partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report load, offsets, key skew and idle gaps over five seconds by topic partition and day."""
    return topics.partition_health(
        {
            "payments": PAYMENT_MESSAGES.read(spark, data_dir),
            "transactions": TRANSACTION_MESSAGES.read(spark, data_dir),
        }
    )


def transactions_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the outbox to a topic and number each key's records in offset order."""
    topic = FolderTopic(storage.make_scratch_path(spark, "topic"))
    reject_sink = create_scratch_file_sink(
        spark, publish.REJECTED_TRANSACTION, "rejects"
    )
    publish.publish_transactions(
        TRANSACTION_OUTBOX.read(spark, data_dir), topic, reject_sink
    )
    messages_df = topic.read(spark).select("msg_key", "msg_offset", "msg_value")
    ordered_messages = OrderedRows(messages_df, ["msg_key"], ["msg_offset"])
    numbered_df = ordered_messages.with_running_sums({"key_position": F.lit(1)})
    return numbered_df.select("msg_key", "key_position", "msg_value")


def transactions_sorted_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all transactions to an archive sorted by creation time and read it back."""
    archive_dir = storage.make_scratch_path(spark, "archive")
    publish.write_sorted_archive(TRANSACTION_EVENTS.read(spark, data_dir), archive_dir)
    return publish.read_sorted_archive(spark, archive_dir)
