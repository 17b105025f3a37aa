"""Payment message codec. Decoding is strict: any schema violation invalidates the whole message."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payflow.codecs.wire import VALUE_COL, WireFormat
from payflow.functions.columns import prevent_pushdown
from payflow.functions.json_text import decimal_places, is_blank
from payflow.schemas import PAYMENT, exact_amount_type, build_schema

PAYMENT_JSON = WireFormat(
    PAYMENT,
    # Maps column names to JSON field names, in serialization order.
    {
        "payment_id": "paymentId",
        "amount": "amount",
        "customer_id": "customerId",
        "status": "status",
        "settled_at": "settledAt",
    },
)


def inspect_payments(messages: DataFrame, scale: int | None = None) -> DataFrame:
    """Add the payment columns and a rejection ``reason``, which is null for a valid message.

    The reason is the first match among ``empty``, ``not_object``, ``unknown_field`` and
    ``bad_value``. Missing and null fields are allowed.

    Amounts are rounded to cents unless ``scale`` is set. In that case they are kept exact,
    ``decimals`` holds the number of decimal places in the source, and amounts that exceed the
    scale get the reason ``inexact_amount``.
    """
    wire_format = _build_payment_format(scale)
    non_object_reason = F.when(is_blank(F.col(VALUE_COL)), "empty").otherwise(
        "not_object"
    )
    reason = (
        F.when(~wire_format.is_object(), non_object_reason)
        .when(wire_format.has_other_fields(), "unknown_field")
        .when(wire_format.has_unreadable_field(), "bad_value")
    )
    if scale is None:
        return wire_format.decode(messages, reason=reason)
    decimals = decimal_places(wire_format.as_written("amount"))
    reason = reason.when(decimals > scale, "inexact_amount")
    return wire_format.decode(
        messages, reason=reason, decimals=decimals.try_cast("int")
    )


def decode_payments(
    messages: DataFrame, *, stop_at_invalid: bool = False, scale: int | None = None
) -> DataFrame:
    """Decode valid messages into typed payments.

    Invalid messages are dropped (``invalid_payments`` returns them). With ``stop_at_invalid``, an
    invalid message fails the query instead, with an error that includes its source and reason.
    """
    is_valid = F.isnull("reason")
    if stop_at_invalid:
        details = F.to_json(F.struct("reason", *messages.columns))
        error_expr = F.raise_error(
            F.concat(F.lit("Invalid payment message: "), details)
        )
        # Prevent predicate pushdown so a later filter cannot run first and hide an invalid message.
        is_valid = prevent_pushdown(F.when(is_valid, True).otherwise(error_expr))
    return inspect_payments(messages, scale).filter(is_valid).drop(VALUE_COL, "reason")


def invalid_payments(messages: DataFrame, scale: int | None = None) -> DataFrame:
    """Return the messages that ``decode_payments`` rejects, unchanged, each with its ``reason``."""
    needs_validation = _build_payment_format(scale).is_unusual()
    if scale is not None:
        needs_validation |= F.col(VALUE_COL).rlike(
            rf'"amount":-?\d++\.\d{{{scale + 1}}}'
        )
    invalid_df = inspect_payments(messages.filter(needs_validation), scale).filter(
        F.isnotnull("reason")
    )
    return invalid_df.select(*messages.columns, "reason")


def with_event_times(messages: DataFrame) -> DataFrame:
    """Add ``event_time_ms`` and ``time_source`` to every message, valid or not.

    Event time is the settlement time of a valid message (``payload``), falling back to the broker's
    record timestamp (``record``). An invalid message's settlement time is ignored even if it parses.
    """
    use_payload_time = F.isnull("reason") & F.isnotnull("settled_at")
    event_time = F.when(use_payload_time, F.col("settled_at")).otherwise(
        F.col("arrived_at")
    )
    return inspect_payments(messages).select(
        *messages.columns,
        F.unix_millis(event_time).alias("event_time_ms"),
        F.when(use_payload_time, "payload").otherwise("record").alias("time_source"),
    )


def _build_payment_format(scale: int | None) -> WireFormat:
    if scale is None:
        return PAYMENT_JSON
    field_types = {field.name: field.dataType for field in PAYMENT} | {
        "amount": exact_amount_type(scale)
    }
    return WireFormat(build_schema(**field_types), PAYMENT_JSON.names)
