"""Ad hoc SQL and lookups by table name, for both stored tables and streams."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from payflow.codecs.transactions import TRANSACTION_JSON, decode_transactions
from payflow.functions.columns import prevent_pushdown
from payflow.functions.time import format_interval
from payflow.operators.event_time import is_end_marker
from payflow.schemas import TRANSACTION
from payflow.sinks import FileSink, Sink
from payflow.sinks.base import drain
from payflow.streaming.run import RunningJob, StreamRun

TRANSACTIONS = "transactions"


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Register a DataFrame as a temporary view and return the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def register_transactions(
    messages: DataFrame, name: str = TRANSACTIONS, *, wire_names: bool = False
) -> DataFrame:
    """Register a topic of JSON transactions as a typed temporary view.

    The view has the message metadata and the seven transaction columns. With ``wire_names`` it has
    only the transaction columns, under their JSON field names.
    """
    transactions = decode_transactions(messages)
    return register_view(
        _with_wire_names(transactions) if wire_names else transactions, name
    )


def json_table(folder: str, schema_ddl: str) -> FileSink:
    """Create a JSON Lines sink from a DDL schema such as ``"id STRING, total BIGINT"``."""
    return FileSink(folder, StructType.fromDDL(schema_ddl), "json")


def start_sql(
    spark: SparkSession,
    statement: str,
    output: Sink,
    run: StreamRun,
    mode: str = "append",
) -> RunningJob:
    """Start a streaming SELECT over registered views. Running aggregates need update mode."""
    return run.start(spark.sql(statement), output, mode=mode)


def start_select(
    messages: DataFrame,
    statement: str,
    output: Sink,
    run: StreamRun,
    *,
    mode: str = "append",
    too_early: Sink | None = None,
    second_reading: DataFrame | None = None,
) -> RunningJob:
    """Run a SELECT over the topic, registered as ``transactions`` with ``createdAt`` as event time.

    The result schema is validated against ``output`` before anything is read or written. In append
    mode each aggregate row is written once: when the watermark (delayed by ``run.lateness``) closes
    its window, or at the end of input. If ``run.lateness`` is None, no rows are late and any
    grouping can be appended.

    Spark's event time starts in 1970, so a watermarked aggregation cannot include pre-epoch rows.
    They are routed to ``too_early``, or fail the job if that sink is not set. The ``too_early``
    query reads ``second_reading`` if given: the same messages under a different consumer group.
    """
    spark = messages.sparkSession
    transactions = decode_transactions(messages)
    register_view(_with_wire_names(transactions), TRANSACTIONS)
    has_aggregation = _has_aggregation(output.fitted(spark.sql(statement)))
    has_watermark = run.lateness is not None

    df = transactions
    if has_aggregation and has_watermark:
        error = F.raise_error(
            "A transaction from before 1970 needs a sink or unlimited lateness"
        )
        epoch_filter = F.when(
            _is_before_epoch(), F.lit(False) if too_early else error
        ).otherwise(True)
        df = df.filter(prevent_pushdown(epoch_filter))
    df = run.clock.with_end_marker(df, "created_at")
    if has_watermark:
        df = df.withWatermark("created_at", format_interval(run.lateness))
    # Prevent pushdown so that the caller's filters stay above the watermark and all rows advance it.
    register_view(
        _with_wire_names(df.filter(prevent_pushdown(~is_end_marker("created_at")))),
        TRANSACTIONS,
    )

    if has_aggregation and not has_watermark and mode == "append":
        if run.every:
            raise ValueError(
                "an endless aggregate needs a lateness, or it never appends a row"
            )
        output = _FinalResultSink(output, run.has_ended(spark))
        mode = "complete"
    job = start_sql(spark, statement, output, run, mode)
    if too_early and has_aggregation and has_watermark:
        pre_epoch_rows = decode_transactions(
            messages if second_reading is None else second_reading
        )
        pre_epoch_rows = pre_epoch_rows.filter(_is_before_epoch()).select(
            *TRANSACTION.names
        )
        return job.and_start(
            lambda: run.start(pre_epoch_rows, too_early, name="too-early")
        )
    return job


@dataclass(frozen=True)
class _FinalResultSink(Sink):
    """Sink that receives the complete result of every batch and forwards only the final one."""

    output: Sink
    input_has_ended: bool

    def write(self, df: DataFrame, batch_id: int | None = None) -> None:
        if self.input_has_ended:
            self.output.write(df, 0)
        else:
            drain(df)


def _with_wire_names(transactions: DataFrame) -> DataFrame:
    return transactions.select(*TRANSACTION.names).withColumnsRenamed(
        dict(TRANSACTION_JSON.names)
    )


def _is_before_epoch() -> Column:
    return F.unix_micros("created_at") < 0


def _has_aggregation(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().analyzed().toString()
    return bool(re.search(r"^[ :+-]*~?Aggregate ", plan, re.MULTILINE))
