"""A table of each transaction's current state, upserted from deliveries of status events."""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payflow.functions.status import is_outcome
from payflow.functions.time import utc_date
from payflow.schemas import TIMESTAMP, TRANSACTION_EVENT, build_schema, require_schema
from payflow.sinks import Change, DayTable, Fold, write_once

TRANSACTION_STATE = build_schema(TRANSACTION_EVENT, first_arrived_at=TIMESTAMP)

_PRECEDENCE_COLUMNS = (
    "arrived_at",
    "status",
    "settled_at",
    "created_at",
    "amount",
    "customer_id",
    "currency",
)


def state_table(spark: SparkSession, path: str) -> DayTable:
    """Return the table maintained by ``merge_transaction_states``.

    It is partitioned by each transaction's first arrival date. Terminal statuses follow within
    days, so a delivery rewrites only recent partitions; hashing random ids would touch all of them.
    """
    first_arrival_date = utc_date("first_arrived_at")
    fold = Fold(["id"], _build_state_aggregates())
    return DayTable(
        spark, path, TRANSACTION_STATE, "first_arrival_date", first_arrival_date, fold
    )


def merge_transaction_states(
    delivery: DataFrame, delivery_name: str, table_path: str, quarantine_path: str
) -> bool:
    """Upsert transaction states. Return False if the delivery has already been merged.

    Terminal statuses take precedence, so a late Pending row never reopens a transaction; ties are
    broken by latest arrival. The ordering is total, so the result does not depend on delivery
    order. Rows with a null id are written to a quarantine directory for each delivery.
    """
    table = state_table(delivery.sparkSession, table_path)
    change = Change(delivery_name)
    if table.has_applied(change):
        return False
    events = require_schema(delivery, TRANSACTION_EVENT)
    null_id_events = events.filter(F.isnull("id"))
    write_once(
        null_id_events, quarantine_path, f"delivery={quote(delivery_name, safe='')}"
    )

    # Treat each event as a candidate state for its transaction.
    states = events.filter(F.isnotnull("id")).withColumn(
        "first_arrived_at", F.col("arrived_at")
    )
    return table.merge(states, change, keys_can_change_day=True)


def _build_state_aggregates() -> dict[str, Column]:
    current_state = F.max(
        F.struct(is_outcome().alias("is_outcome"), *_PRECEDENCE_COLUMNS)
    )
    first_arrival = {"first_arrived_at": F.min("first_arrived_at")}
    return {name: current_state[name] for name in _PRECEDENCE_COLUMNS} | first_arrival
