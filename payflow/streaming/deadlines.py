"""Alerts for Pending transactions whose outcome does not arrive in time."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payflow.functions.nulls import all_not_null
from payflow.functions.status import is_outcome, is_pending
from payflow.functions.time import HOUR, add_duration
from payflow.operators.event_time import END_OF_TIME_MICROS
from payflow.schemas import TIMESTAMP, TEXT, build_schema
from payflow.sinks import Sink
from payflow.sinks.commits import CommitStore
from payflow.streaming.first_rows import first_matching_row, is_new, with_batch_time
from payflow.streaming.run import RunningJob, StreamRun
from payflow.streaming.steps import StepState, StatefulStep

OVERDUE_ALERT = build_schema(
    id=TEXT, customer_id=TEXT, pending_since=TIMESTAMP, deadline_at=TIMESTAMP
)


def start_overdue_alerts(
    transactions: DataFrame, output: Sink, run: StreamRun, patience: timedelta = HOUR
) -> RunningJob:
    """Emit one alert for each id with no outcome within ``patience`` of its first Pending row.

    Event time is the latest ``arrived_at`` on the stream, so a deadline expires even if its id
    receives no more rows. An outcome that arrived before the Pending row also counts. One that
    arrives after the deadline does not retract the alert.
    """
    first_pending = first_matching_row(is_pending(), "customer_id")
    deadline = add_duration(first_pending["arrived_at"], patience)
    resolved_on_time = F.min(F.when(is_outcome(), F.col("arrived_at"))) <= deadline
    deadline_status = F.struct(
        "id",
        first_pending["customer_id"].alias("customer_id"),
        first_pending["arrived_at"].alias("pending_since"),
        deadline.alias("deadline_at"),
        resolved_on_time.eqNullSafe(True).alias("answered"),
        is_new(is_pending()).alias("is_new"),
    )
    # Most transactions in a large batch resolve within it and only serve to advance event time.
    needs_tracking = all_not_null("id", "standing.deadline_at") & ~(
        F.col("standing.is_new") & F.col("standing.answered")
    )
    status_by_id = (
        with_batch_time(transactions)
        .groupBy("id")
        .agg(
            deadline_status.alias("standing"),
            F.max("arrived_at").alias("last_arrived_at"),
        )
        .select(
            F.when(needs_tracking, F.col("standing")).alias("standing"),
            "last_arrived_at",
        )
    )
    return run.start(
        status_by_id, _DeadlineStep(run.step_folder, output), mode="update"
    )


class _DeadlineStep(StatefulStep):
    """Tracks open deadlines using the status of each id updated in a micro-batch.

    State holds only the unresolved transactions from the last ``patience`` interval, so a batch
    never has to scan the full history of ids.
    """

    def advance(
        self, batch_df: DataFrame, prev_state: StepState, store: CommitStore
    ) -> tuple[DataFrame, StepState]:
        status_by_id = store.read_parts([store.add_part(batch_df)], batch_df.schema)
        prev_watermark = prev_state.facts.get("now", -END_OF_TIME_MICROS)
        max_event_time = F.greatest(
            F.unix_micros(F.max("last_arrived_at")), F.lit(prev_watermark)
        )
        watermark = status_by_id.agg(max_event_time).first()[0]

        deadline = F.unix_micros("deadline_at")
        updates_df = status_by_id.select("standing.*").filter(all_not_null("id"))
        not_yet_alerted = F.col("is_new") | (deadline >= prev_watermark)
        unresolved_df = updates_df.filter(~F.col("answered") & not_yet_alerted)
        prev_open_df = store.read_parts(prev_state.parts_for("open"), OVERDUE_ALERT)
        unchanged_df = prev_open_df.join(updates_df, "id", "left_anti")
        deadlines_df = unchanged_df.unionByName(
            unresolved_df.select(*OVERDUE_ALERT.names)
        )

        open_part = store.add_part(deadlines_df.filter(deadline >= watermark))
        return deadlines_df.filter(deadline < watermark), StepState(
            {"open": [open_part]}, {"now": watermark}
        )
