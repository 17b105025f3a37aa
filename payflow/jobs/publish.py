"""Jobs that write transactions in creation order to a topic or a replay archive."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payflow.codecs.transactions import OUTBOX_JSON, get_serialization_error
from payflow.functions.nulls import nulls_last
from payflow.functions.status import is_pending
from payflow.operators.ordered import OrderedRows
from payflow.operators.slices import SliceConfig
from payflow.schemas import (
    OUTBOX_TRANSACTION,
    RECORD,
    TEXT,
    TRANSACTION_EVENT,
    LONG,
    build_schema,
    require_schema,
)
from payflow.sinks import FileSink
from payflow.sources.topics import SEND_POSITION, Topic

_log = logging.getLogger(__name__)

REJECTED_TRANSACTION = build_schema(OUTBOX_TRANSACTION, reason=TEXT)
ARCHIVED_TRANSACTION = build_schema(
    build_schema(replay_position=LONG), TRANSACTION_EVENT
)

_RANGE_PARTITION_COL = "from_position"
# Each slice is written as one file, so small archives use fewer slices than the default.
_ARCHIVE_SLICING = SliceConfig(candidate_share=0.0002)


def _get_creation_sort_keys() -> list[Column | str]:
    """Return sort keys for creation time and id, with Pending rows first on ties."""
    return [*nulls_last("created_at", "id"), "is_twin"]


def publish_transactions(
    outbox: DataFrame, topic: Topic, rejects: FileSink, batch_name: str | None = None
) -> None:
    """Publish each outbox row as a JSON record keyed by customer, in creation order.

    Rows that cannot be serialized go to ``rejects`` with a reason and do not block other rows.

    An outbox is an immutable batch, identified by ``batch_name`` or else by a digest of its rows.
    Republishing it sends only the records that an interrupted run left unsent.
    """
    validated = require_schema(outbox, OUTBOX_TRANSACTION).withColumn(
        "reason", get_serialization_error()
    )
    digest = F.sum(F.xxhash64(*OUTBOX_TRANSACTION.names).cast("decimal(28,0)"))
    row_count, digest, rejected_count = validated.agg(
        F.count("*"), digest, F.count("reason")
    ).first()
    batch_name = batch_name or f"outbox-{row_count}-{digest}"
    if rejected_count:
        _log.warning(
            "%d transactions cannot be serialized and are not published", rejected_count
        )
        rejects.append_once(validated.filter(F.isnotnull("reason")), batch_name)

    records = validated.filter(F.isnull("reason")).select(
        "created_at",
        "id",
        (~is_pending()).alias("is_twin"),
        OUTBOX_JSON.encode().alias("msg_value"),
        F.col("customer_id").alias("msg_key"),
    )
    ordered = OrderedRows(
        records, [], [*_get_creation_sort_keys(), "msg_value", "msg_key"]
    )
    numbered = ordered.with_row_numbers(SEND_POSITION)
    topic.send_in_order(numbered.select(SEND_POSITION, *RECORD.names), batch_name)


def write_sorted_archive(transactions: DataFrame, folder: str) -> None:
    """Number all rows in creation order and write them to a new directory of sorted files.

    Each ``from_position=<n>`` partition holds one range of ``replay_position``, so a reader can
    replay partitions sequentially or seek to a position.
    """
    events = require_schema(transactions, TRANSACTION_EVENT).withColumn(
        "is_twin", ~is_pending()
    )
    tiebreakers = nulls_last(
        "arrived_at", "status", "settled_at", "customer_id", "currency", "amount"
    )
    (
        OrderedRows(
            events, [], [*_get_creation_sort_keys(), *tiebreakers], _ARCHIVE_SLICING
        )
        .with_row_numbers("replay_position", run_start=_RANGE_PARTITION_COL)
        .select(*ARCHIVED_TRANSACTION.names, _RANGE_PARTITION_COL)
        .sortWithinPartitions(_RANGE_PARTITION_COL, "replay_position")
        .write.parquet(folder, partitionBy=_RANGE_PARTITION_COL)
    )


def read_sorted_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read an archive written by ``write_sorted_archive``."""
    return (
        spark.read.schema(ARCHIVED_TRANSACTION)
        .parquet(folder)
        .drop(_RANGE_PARTITION_COL)
    )
