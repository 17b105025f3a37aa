"""Explicit schemas for every feed and stored result. The library never infers a schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

TEXT = StringType()
LONG = LongType()
TIMESTAMP = TimestampType()
TIMESTAMP_NTZ = TimestampNTZType()
MONEY = DecimalType(38, 2)
TRANSACTION_AMOUNT = DecimalType(10, 2)
EXACT_DIGITS = 18


class SchemaMismatchError(ValueError):
    """Raised when a DataFrame does not match the schema declared by a job or table."""


def exact_amount_type(scale: int) -> DecimalType:
    """Return the decimal type for unrounded amounts below 1e18 with the given ``scale``."""
    if not 0 <= scale <= EXACT_DIGITS:
        raise ValueError(f"the scale must be from 0 to {EXACT_DIGITS}")
    return DecimalType(EXACT_DIGITS + scale, scale)


def build_schema(*bases: StructType, **fields: DataType) -> StructType:
    """Build a schema from the columns of ``bases``, followed by ``fields`` as nullable columns."""
    base_fields = [field for base in bases for field in base.fields]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in fields.items()]
    )


RECORD = build_schema(msg_key=TEXT, msg_value=TEXT)
MESSAGE = build_schema(
    build_schema(partition_id=LONG, msg_offset=LONG, arrived_at=TIMESTAMP), RECORD
)

PAYMENT = build_schema(
    payment_id=TEXT, amount=MONEY, customer_id=TEXT, status=TEXT, settled_at=TIMESTAMP
)
PAYMENT_EVENT = build_schema(PAYMENT, arrived_at=TIMESTAMP)

TRANSACTION = build_schema(
    id=TEXT,
    status=TEXT,
    created_at=TIMESTAMP,
    settled_at=TIMESTAMP,
    customer_id=TEXT,
    currency=TEXT,
    amount=TRANSACTION_AMOUNT,
)
TRANSACTION_EVENT = build_schema(TRANSACTION, arrived_at=TIMESTAMP)
OUTBOX_TRANSACTION = build_schema(
    id=TEXT,
    customer_id=TEXT,
    amount=DoubleType(),
    currency=TEXT,
    status=TEXT,
    created_at=TIMESTAMP,
    settled_at=TIMESTAMP,
)

ACTIVITY_EVENT = build_schema(
    event_id=LONG,
    ts=TIMESTAMP_NTZ,
    user_id=LONG,
    event_type=TEXT,
    value=DoubleType(),
    props=TEXT,
)

VOLUME_WINDOW = build_schema(
    customer_id=TEXT,
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    total_amount=MONEY,
    payment_count=LONG,
)
CUSTOMER_COUNT = build_schema(customer_id=TEXT, total_count=LONG)
DAILY_TOTAL = build_schema(
    window_start=TIMESTAMP_NTZ,
    window_end=TIMESTAMP_NTZ,
    total_amount=MONEY,
    total_count=LONG,
)


def require_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns in ``schema``, raising if any is missing or has a different type."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()}, "
        f"is {actual_types.get(field.name, 'missing')}"
        for field in schema.fields
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError("; ".join(mismatches))
    return df.select(*schema.names)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast a DataFrame to a sink's schema using ``INSERT INTO`` casting rules.

    Columns are matched by name. Numeric types may be widened or narrowed, and an overflow fails
    the write. Strings are never cast to numbers.
    """
    if sorted(df.columns) != sorted(schema.names):
        raise SchemaMismatchError(
            f"expected the columns {schema.names}, got {df.columns}"
        )
    return df.to(schema)
