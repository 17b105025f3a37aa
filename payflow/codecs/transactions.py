"""Transaction message codec. Decoding is lenient: only the invalid fields become null."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payflow.codecs.wire import VALUE_COL, WireFormat
from payflow.functions.nulls import any_of
from payflow.schemas import OUTBOX_TRANSACTION, TRANSACTION

# Maps column names to JSON field names, in serialization order.
_WIRE_NAMES = {
    "id": "id",
    "customer_id": "customerId",
    "amount": "amount",
    "currency": "currency",
    "status": "status",
    "created_at": "createdAt",
    "settled_at": "settledAt",
}
# The publisher writes amounts as doubles, and consumers read them as decimals.
OUTBOX_JSON = WireFormat(OUTBOX_TRANSACTION, _WIRE_NAMES)
TRANSACTION_JSON = WireFormat(TRANSACTION, _WIRE_NAMES)

_TEXT_COLUMNS = ("id", "customer_id", "currency", "status")
_TIME_COLUMNS = ("created_at", "settled_at")


def inspect_transactions(messages: DataFrame) -> DataFrame:
    """Add the transaction columns and three flags for detecting data lost during decoding.

    ``is_object`` is false for messages that the decoder skips. ``amount_sent`` and
    ``created_at_sent`` indicate that the field had a value, whether or not it could be parsed.
    """
    decoded_df = TRANSACTION_JSON.decode(
        messages,
        is_object=TRANSACTION_JSON.is_object(),
        amount_sent=TRANSACTION_JSON.was_sent("amount"),
        created_at_sent=TRANSACTION_JSON.was_sent("created_at"),
    )
    truncated_timestamps = {
        column: F.timestamp_millis(F.unix_millis(column)) for column in _TIME_COLUMNS
    }
    return decoded_df.withColumns(truncated_timestamps)


def decode_transactions(messages: DataFrame) -> DataFrame:
    """Decode each JSON object message into a typed transaction with millisecond timestamps."""
    metadata_cols = [name for name in messages.columns if name != VALUE_COL]
    return (
        inspect_transactions(messages)
        .filter("is_object")
        .select(*metadata_cols, *TRANSACTION.names)
    )


def get_serialization_error() -> Column:
    """Return the reason an outbox row cannot be losslessly serialized to JSON, or null if it can."""
    has_invalid_utf8 = any_of(~F.is_valid_utf8(column) for column in _TEXT_COLUMNS)
    return F.when(has_invalid_utf8, "invalid_utf8")
