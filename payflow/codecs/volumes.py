"""Codec for the per-customer window records published by the volume job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payflow.codecs.wire import VALUE_COL, WireFormat
from payflow.functions.columns import prevent_pushdown
from payflow.functions.nulls import all_not_null
from payflow.schemas import TEXT, VOLUME_WINDOW

VOLUME_JSON = WireFormat(
    VOLUME_WINDOW,
    # Maps column names to JSON field names, in serialization order.
    {
        "customer_id": "customerId",
        "total_amount": "totalAmount",
        "payment_count": "count",
        "window_start": "windowStart",
        "window_end": "windowEnd",
    },
)


def encode_volumes(windows: DataFrame, key: str = VALUE_COL) -> DataFrame:
    """Encode each window as a ``msg_key``, ``msg_value`` record.

    By default the key equals the value, which spreads even a high-volume customer across all
    partitions. ``key="customer_id"`` preserves per-customer ordering instead. A total that is
    already a string, such as the result of ``sum_exact``, is written verbatim.
    """
    verbatim_cols = (
        ["total_amount"] if windows.schema["total_amount"].dataType == TEXT else []
    )
    encoded_df = windows.withColumn(
        VALUE_COL, VOLUME_JSON.encode(verbatim=verbatim_cols)
    )
    return encoded_df.select(F.col(key).alias("msg_key"), VALUE_COL)


def decode_volumes(records: DataFrame) -> DataFrame:
    """Decode records from ``encode_volumes`` into windows. A corrupt record fails the query."""
    has_required_fields = all_not_null(
        "total_amount", "payment_count", "window_start", "window_end"
    )
    decoded_df = VOLUME_JSON.decode(
        records, intact=VOLUME_JSON.is_object() & has_required_fields
    )
    error_expr = F.raise_error(
        F.concat_ws(" ", F.lit("Damaged volume record:"), VALUE_COL)
    )
    validated_df = decoded_df.filter(
        prevent_pushdown(F.when(F.col("intact"), True).otherwise(error_expr))
    )
    return validated_df.select(*VOLUME_WINDOW.names)
