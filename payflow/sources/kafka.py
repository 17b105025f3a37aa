"""Kafka topics. Requires Spark's ``spark-sql-kafka-0-10`` package on the classpath."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from pathlib import Path
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from payflow import storage
from payflow.functions.time import floor_div
from payflow.schemas import TEXT, LONG
from payflow.sources.topics import SEND_POSITION, Topic

STARTING_OFFSETS = ("earliest", "latest")

_FORMAT = "kafka"
_PRIVATE_KEY_OPTION = "kafka.ssl.keystore.key"
_REDACTION_REGEX_SETTING = "spark.sql.redaction.options.regex"


@dataclass(frozen=True)
class PemCredentials:
    """A client's key and certificates for mutual TLS, as PEM text."""

    private_key: str = field(repr=False)
    certificate_chain: str
    trusted_certificates: str

    @classmethod
    def from_files(
        cls, key_path: str, cert_chain_path: str, ca_path: str
    ) -> PemCredentials:
        """Load credentials from the three PEM files."""
        return cls(
            *(Path(path).read_text() for path in (key_path, cert_chain_path, ca_path))
        )

    def client_options(self) -> dict[str, str]:
        """Return the connector's SSL options for these credentials."""
        return {
            "kafka.security.protocol": "SSL",
            "kafka.ssl.keystore.type": "PEM",
            _PRIVATE_KEY_OPTION: self.private_key,
            "kafka.ssl.keystore.certificate.chain": self.certificate_chain,
            "kafka.ssl.truststore.type": "PEM",
            "kafka.ssl.truststore.certificates": self.trusted_certificates,
        }


@dataclass(frozen=True)
class KafkaTopic(Topic):
    """A topic on a Kafka cluster. Writes are at-least-once.

    Attributes:
        start_at: ``earliest``, ``latest``, or an offset for every partition. Only applies to a
            job's first run; later runs resume from the checkpointed offsets.
        max_records_per_batch: maximum number of records read per micro-batch.
        max_records_per_task: threshold for splitting a large partition across read tasks.
        records_per_wave: maximum number of records in each ``send_in_order`` batch.
        sent_folder: shared folder for the markers of completed sends to this topic.
    """

    servers: str
    topic: str
    consumer_group: str | None = None
    credentials: PemCredentials | None = None
    start_at: str | Mapping[int, int] = "latest"
    max_records_per_batch: int | None = None
    max_records_per_task: int = 1_000_000
    records_per_wave: int = 20_000_000
    sent_folder: str | None = None

    def __post_init__(self) -> None:
        if not self.servers or not self.topic:
            raise ValueError("a Kafka topic needs both servers and a name")
        if isinstance(self.start_at, str) and self.start_at not in STARTING_OFFSETS:
            raise ValueError(
                f"start_at must be one of {STARTING_OFFSETS}, not {self.start_at!r}"
            )

    def source_options(self) -> dict[str, str]:
        """Return the connector options for reading."""
        is_named = isinstance(self.start_at, str)
        options = {
            "subscribe": self.topic,
            "startingOffsets": (
                self.start_at if is_named else json.dumps({self.topic: self.start_at})
            ),
            "kafka.group.id": self.consumer_group,
            "maxOffsetsPerTrigger": self.max_records_per_batch,
            "maxRecordsPerPartition": self.max_records_per_task,
        }
        configured = {
            key: str(value) for key, value in options.items() if value is not None
        }
        return self._client_options() | configured

    def sink_options(self) -> dict[str, str]:
        """Return the connector options for writing. Producer retries preserve ordering."""
        producer_options = {"kafka.acks": "all", "kafka.enable.idempotence": "true"}
        return self._client_options() | producer_options | {"topic": self.topic}

    def for_another_query(self, name: str) -> KafkaTopic:
        """Return a copy with its own consumer group, since queries must not share one."""
        return replace(
            self, consumer_group=self.consumer_group and f"{self.consumer_group}-{name}"
        )

    def read(self, spark: SparkSession) -> DataFrame:
        redact_private_keys(spark)
        options = self.source_options() | {"startingOffsets": "earliest"}
        return from_connector(spark.read.load(format=_FORMAT, **options))

    def read_stream(self, spark: SparkSession) -> DataFrame:
        redact_private_keys(spark)
        return from_connector(
            spark.readStream.load(format=_FORMAT, **self.source_options())
        )

    def write(self, df: DataFrame, batch_id: int | None = None) -> None:
        redact_private_keys(df.sparkSession)
        to_connector(df).write.save(
            format=_FORMAT, mode="append", **self.sink_options()
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        redact_private_keys(stream.sparkSession)
        return (
            to_connector(stream)
            .writeStream.format(_FORMAT)
            .options(**self.sink_options())
        )

    def send_once(self, records: DataFrame, write_id: str) -> None:
        if self.sent_folder is None:
            raise ValueError(
                "sending something once needs a sent_folder to record it in"
            )
        spark = records.sparkSession
        marker = f"{self.sent_folder}/{quote(write_id, safe='')}.json"
        if not storage.exists(spark, marker):
            self.write(records)
            storage.write_json_atomic(spark, marker, {"topic": self.topic})

    def send_in_order(self, records: DataFrame, write_id: str) -> None:
        """Stage records in batches of consecutive positions and send the batches sequentially.

        Per-key ordering requires a single producer per key. Batching limits the load on that task
        and keeps the whole topic roughly in send order for consumers' watermarks. After an
        interruption, only the incomplete batch is resent.
        """
        spark = records.sparkSession
        batch_index = floor_div(F.col(SEND_POSITION) - 1, self.records_per_wave)
        with storage.scratch_space(spark):
            folder = storage.make_scratch_path(spark, "outgoing")
            records.withColumn("wave", batch_index).write.parquet(
                folder, partitionBy="wave"
            )
            for index in range(len(storage.list_folder(spark, folder))):
                batch_df = spark.read.schema(records.schema).parquet(
                    f"{folder}/wave={index}"
                )
                batch_df = batch_df.repartition("msg_key").sortWithinPartitions(
                    SEND_POSITION
                )
                self.send_once(
                    batch_df, f"{write_id}-wave-{index}-of-{self.records_per_wave}"
                )

    def _client_options(self) -> dict[str, str]:
        ssl_options = self.credentials.client_options() if self.credentials else {}
        return {"kafka.bootstrap.servers": self.servers} | ssl_options


def redact_private_keys(spark: SparkSession) -> None:
    """Redact the private key option in plans and event logs, as Spark does not by default."""
    pattern = spark.conf.get(_REDACTION_REGEX_SETTING)
    if not pattern.endswith(_PRIVATE_KEY_OPTION):
        spark.conf.set(_REDACTION_REGEX_SETTING, f"{pattern}|{_PRIVATE_KEY_OPTION}")


def from_connector(kafka_df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to the message schema."""
    return kafka_df.select(
        F.col("partition").cast(LONG).alias("partition_id"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("arrived_at"),
        F.col("key").cast(TEXT).alias("msg_key"),
        F.col("value").cast(TEXT).alias("msg_value"),
    )


def to_connector(records: DataFrame) -> DataFrame:
    """Convert records to the schema that Spark's Kafka sink expects."""
    columns = [F.col("msg_key").alias("key"), F.col("msg_value").alias("value")]
    if SEND_POSITION in records.columns:
        # Pin null keys to partition 0; Kafka would otherwise spread them and lose their order.
        columns.append(F.when(F.isnull("msg_key"), 0).alias("partition"))
    return records.select(*columns)
