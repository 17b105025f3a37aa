"""The running count per customer as a changelog of inserts, retractions and updates.

Update mode only emits a key's new value. A consumer that sums counts instead of upserting them by
key also needs the old value retracted, so the counts are kept in a state table. Each batch writes
and shuffles only the customers that it changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payflow.reports.customers import explode_count_changes
from payflow.schemas import TIMESTAMP, TEXT, LONG, build_schema
from payflow.sinks import Fold, Sink
from payflow.sinks.commits import CommitStore
from payflow.streaming.run import RunningJob, StreamRun
from payflow.streaming.steps import StepState, StatefulStep
from payflow.streaming.totals import IS_NEW, append_totals

COUNT_CHANGE = build_schema(
    customer_id=TEXT, change_kind=TEXT, total_count=LONG, changed_at=TIMESTAMP
)


def start_count_changelog(
    transactions: DataFrame, output: Sink, run: StreamRun
) -> RunningJob:
    """Emit ``+I`` for each batch's new customers, and ``-U`` and ``+U`` for existing ones.

    Each customer is updated once per batch, regardless of row count; ``changed_at`` is the
    customer's latest arrival time in that batch.
    """
    arrivals = transactions.select("customer_id", "arrived_at")
    return run.start(arrivals, _ChangelogStep(run.step_folder, output))


class _ChangelogStep(StatefulStep):
    def advance(
        self, batch_df: DataFrame, state: StepState, store: CommitStore
    ) -> tuple[DataFrame, StepState]:
        total = F.sum("total_count")
        batch_counts = batch_df.groupBy("customer_id").agg(
            F.count("*").alias("total_count"), F.max("arrived_at").alias("changed_at")
        )
        fold = Fold(
            ["customer_id"], {"total_count": total, "changed_at": F.max("changed_at")}
        )
        affected_df, parts = append_totals(
            batch_counts, fold, state.parts_for("counts"), store
        )

        def get_batch_value(column: str) -> Column:
            return F.max(F.when(F.col(IS_NEW), F.col(column)))

        counts = affected_df.groupBy("customer_id").agg(
            (total - get_batch_value("total_count")).alias("old"),
            total.alias("new"),
            get_batch_value("changed_at").alias("changed_at"),
        )
        changes = counts.filter(F.isnotnull("old")).select(
            "customer_id",
            explode_count_changes(F.col("old"), F.col("new")),
            "changed_at",
        )
        return changes, StepState({"counts": parts})
