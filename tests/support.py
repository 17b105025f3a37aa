"""Helpers for building small test inputs and collecting results as plain Python values."""

from __future__ import annotations

import json
from collections import Counter
from datetime import UTC, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from payflow.sources.tables import ALL_TABLES, read_parquet_stream

NO_LATENESS = timedelta(0)


def utc_time(clock: str, day: int = 0) -> datetime:
    """Return the UTC datetime for a time of day, ``day`` days after Wednesday 1 October 2025."""
    return datetime.combine(midnight(day), time.fromisoformat(clock), UTC)


def midnight(day: int) -> datetime:
    """Return midnight as a naive datetime, using the same day offset as ``utc_time``."""
    return datetime(2025, 10, 1) + timedelta(days=day)


def money(amount: object) -> Decimal | None:
    """Convert an amount to an exact ``Decimal``, preserving ``None``."""
    return None if amount is None else Decimal(str(amount))


def make_payment(settled_at, amount=1, customer_id="ann", **others) -> dict:
    """Build a payment row that by default is settled and arrives at ``settled_at``."""
    defaults = {"payment_id": "1", "status": "Settled", "arrived_at": settled_at}
    fields = {
        "settled_at": settled_at,
        "amount": money(amount),
        "customer_id": customer_id,
    }
    return defaults | fields | others


def transaction(created_at, amount=1, customer_id="ann", **others) -> dict:
    """Build a transaction row that by default is settled and arrives at ``created_at``."""
    defaults = {
        "id": "t",
        "status": "Settled",
        "currency": "GBP",
        "arrived_at": created_at,
    }
    fields = {
        "created_at": created_at,
        "amount": money(amount),
        "customer_id": customer_id,
    }
    return defaults | fields | others


def make_transaction_message(time: datetime, amount: object, **others) -> str:
    """Build a JSON transaction message. Pass extra fields by their wire-format names."""
    return json.dumps({"createdAt": time.isoformat(), "amount": amount} | others)


def make_message_rows(*values: str | None, **others) -> list[dict]:
    """Build message rows with consecutive offsets in a single partition."""
    common_fields = {"partition_id": 0, "arrived_at": utc_time("12:00")} | others
    return [
        common_fields | {"msg_offset": offset, "msg_value": value}
        for offset, value in enumerate(values)
    ]


class ParquetFeed:
    """A source directory to which a test appends Parquet files one at a time."""

    def __init__(
        self, spark: SparkSession, folder: Path, schema: StructType | str
    ) -> None:
        self._spark, self.folder = spark, folder
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        folder.mkdir()

    def deliver(self, *rows: dict | tuple) -> str:
        """Write the rows to a new Parquet file and return its path. Omitted columns are null."""
        columns = self._schema.names
        records = [
            row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
        ]
        path = self.folder / f"{len(list(self.folder.iterdir())):04d}.parquet"
        staging_path = path.with_name(f"_{path.name}")
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(self._schema)), staging_path
        )
        return str(staging_path.rename(path))

    def read(self) -> DataFrame:
        """Read all files written so far as a batch DataFrame."""
        return self._spark.read.schema(self._schema).parquet(str(self.folder))

    def stream(self) -> DataFrame:
        """Read the directory as a streaming DataFrame."""
        return read_parquet_stream(self._spark, str(self.folder), self._schema)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, keeping ``TimestampType`` values timezone-aware."""
    arrow_table = df.select(*(columns or ["*"])).toArrow()
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows into a multiset for order-independent comparison."""
    return Counter(collect_rows(df, *columns))


def multiset(*rows: tuple) -> Counter:
    """Build a multiset of expected rows to compare with ``collect_multiset``."""
    return Counter(rows)


def get_max_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the DataFrame's largest output partition."""
    rows_with_partition_id = collect_multiset(
        df.withColumn("task", F.spark_partition_id())
    )
    partition_sizes = Counter(row[-1] for row in rows_with_partition_id.elements())
    return max(partition_sizes.values()) / partition_sizes.total()


def connect_duckdb(data_dir: Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the source tables registered as views."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in ALL_TABLES:
        connection.execute(
            f"CREATE VIEW {table.name} AS FROM '{table.path(str(data_dir))}'"
        )
    return connection


def normalize_rows(rows: list[tuple]) -> Counter:
    """Return the rows as a multiset, with floats rounded to nine significant digits."""
    return Counter(tuple(map(_normalize_float, row)) for row in rows)


def assert_matches_sql(df: DataFrame, query: str, data_dir: Path) -> None:
    """Assert that the DataFrame and the DuckDB query have the same columns and multiset of rows."""
    with connect_duckdb(data_dir) as connection:
        relation = connection.sql(query)
        assert df.columns == relation.columns
        expected = normalize_rows(relation.fetchall())
    actual = normalize_rows(collect_rows(df))
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not unexpected and not missing
    ), f"surplus: {unexpected[:3]}, missing: {missing[:3]}"


def _normalize_float(value: object) -> object:
    # Add a relative epsilon so an exact five in the tenth digit rounds the same for both engines.
    return f"{value * (1 + 1e-12):.9g}" if isinstance(value, float) else value
