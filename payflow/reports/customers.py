"""Per-customer counts, rolling totals, statements and baselines for the transaction feed."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payflow.functions.money import sum_absolute, from_cents, to_cents, total
from payflow.functions.nulls import all_not_null
from payflow.functions.status import is_settled
from payflow.functions.time import DAY, WEEK, utc_date
from payflow.operators.clipping import sigma_clip
from payflow.operators.event_time import EventClock
from payflow.operators.ordered import OrderedRows
from payflow.operators.trailing import TrailingFrame
from payflow.operators.windows import window_aggregate
from payflow.schemas import MONEY

TRAILING_WEEK = TrailingFrame(
    keys=("customer_id",),
    time="created_at",
    amount="abs_amount",
    span=WEEK,
    count_as="one_week_total_count",
    sum_as="one_week_total_amount",
)

# Changelog row kinds: insert a new key, retract its old value and emit its updated value.
INSERT, RETRACT, UPDATE = "+I", "-U", "+U"


def counts_by_customer(transactions: DataFrame, of: str = "*") -> DataFrame:
    """Count rows, or non-null values in the column ``of``, per customer."""
    return transactions.groupBy("customer_id").agg(F.count(of).alias("total_count"))


def explode_count_changes(old_count: Column, new_count: Column) -> Column:
    """Explode a count update into changelog rows of ``change_kind`` and ``total_count``."""

    def build_change(kind: str, count: Column) -> Column:
        return F.struct(F.lit(kind).alias("change_kind"), count.alias("total_count"))

    update_pair = F.array(
        build_change(RETRACT, old_count), build_change(UPDATE, new_count)
    )
    return F.inline(
        F.when(old_count == 0, F.array(build_change(INSERT, new_count))).otherwise(
            update_pair
        )
    )


def count_changelog(transactions: DataFrame) -> DataFrame:
    """Build a changelog of each customer's running row count, updated for every input row."""
    arrivals = transactions.select(
        "customer_id", F.col("arrived_at").alias("changed_at")
    )
    numbered = OrderedRows(arrivals, ["customer_id"], ["changed_at"]).with_row_numbers(
        "count"
    )
    changes = explode_count_changes(F.col("count") - 1, F.col("count"))
    return numbered.select("customer_id", changes, "changed_at")


def trailing_week_input_columns() -> list[Column | str]:
    """Return the transaction columns required by ``TRAILING_WEEK``."""
    return ["customer_id", "created_at", F.abs("amount").alias("abs_amount")]


def trailing_week(transactions: DataFrame) -> DataFrame:
    """Add the customer's rolling 168-hour count and absolute total to each settled transaction."""
    settled = transactions.filter(is_settled())
    return TRAILING_WEEK.totals(settled.select("id", *trailing_week_input_columns()))


def limit_crossings(trailing_totals: DataFrame, limit: Decimal) -> DataFrame:
    """Find the timestamps when transactions pushed a customer's rolling total above ``limit``."""
    week_total = F.col(TRAILING_WEEK.sum_as)
    return (
        trailing_totals.filter(week_total > limit)
        .groupBy("customer_id", "created_at")
        .agg(
            total("abs_amount").alias("added_amount"),
            F.max(TRAILING_WEEK.sum_as).alias(TRAILING_WEEK.sum_as),
            F.max(TRAILING_WEEK.count_as).alias(TRAILING_WEEK.count_as),
        )
        .filter(week_total - F.col("added_amount") <= limit)
    )


def week_snapshots(transactions: DataFrame) -> DataFrame:
    """Build daily snapshots of each customer's settled count and total over seven UTC days.

    Inactive days within a week of activity also get a snapshot, up to the feed's latest date.
    Daily totals are repartitioned by customer before each is exploded into its seven snapshots.
    A customer has at most one row per day, which limits skew.
    """
    settled = transactions.filter(is_settled() & all_not_null("created_at"))
    latest_date = settled.agg(utc_date(F.max("created_at"))).scalar()
    daily_totals = settled.groupBy(
        "customer_id", utc_date("created_at").alias("day")
    ).agg(F.count("amount").alias("count"), sum_absolute().alias("amount"))
    return (
        daily_totals.repartition("customer_id")
        .withColumn("age", F.explode(F.lit(list(range(WEEK.days)))))
        .withColumn("snapshot_date", F.date_add("day", "age"))
        .filter(F.col("snapshot_date") <= latest_date)
        .groupBy("customer_id", "snapshot_date")
        .agg(
            F.sum("count").alias("one_week_total_count"),
            F.sum("amount").alias("one_week_total_amount"),
            F.count("*").cast("int").alias("active_days"),
        )
    )


def daily_statement(transactions: DataFrame) -> DataFrame:
    """Compute charges, refunds and the running net per customer, currency and UTC settlement date.

    Resent rows are deduplicated. The running total is computed over daily aggregates, so each
    window partition has at most one row per day.
    """
    amount = F.col("amount")
    running_window = Window.partitionBy("customer_id", "currency").orderBy(
        "settle_date"
    )
    net = F.col("charged_amount") - F.col("refunded_amount")
    return (
        transactions.filter(is_settled() & all_not_null("settled_at", "customer_id"))
        .select("id", "customer_id", "currency", "amount", "settled_at")
        .distinct()
        .groupBy("customer_id", "currency", utc_date("settled_at").alias("settle_date"))
        .agg(
            F.count("*").alias("transaction_count"),
            total(F.when(amount > 0, amount)).alias("charged_amount"),
            total(F.when(amount < 0, -amount)).alias("refunded_amount"),
        )
        .withColumn("running_net", F.sum(net).over(running_window).cast(MONEY))
    )


def activity_in_both_feeds(
    payments: DataFrame, transactions: DataFrame, clock: EventClock = EventClock()
) -> DataFrame:
    """Aggregate settled payments and transactions per non-null customer and UTC day.

    A single aggregation over the union avoids join state. Each feed has its own watermark, and
    a day is finalized only once both watermarks have passed it.
    """
    feeds = {"payment": payments, "transaction": transactions}
    payment_rows, transaction_rows = (
        clock.admit(
            df.select(
                "customer_id",
                "status",
                "settled_at",
                "amount",
                F.lit(feed).alias("feed"),
            ),
            "settled_at",
            is_settled() & all_not_null("customer_id"),
        )
        for feed, df in feeds.items()
    )
    aggregates = {}
    for feed in feeds:
        is_from_feed = F.col("feed") == feed
        aggregates[f"{feed}_count"] = F.count_if(is_from_feed)
        aggregates[f"{feed}_amount"] = total(F.when(is_from_feed, F.col("amount")))
    daily_totals = window_aggregate(
        payment_rows.unionByName(transaction_rows),
        keys=["customer_id"],
        time="settled_at",
        size=DAY,
        aggregates=aggregates,
    )
    return daily_totals.select(
        "customer_id", utc_date("window_start").alias("settle_date"), *aggregates
    )


def amount_baselines(transactions: DataFrame, sigmas: int = 3) -> DataFrame:
    """Compute settled amount statistics per non-null customer, sigma-clipped to convergence."""
    abs_amounts = transactions.filter(
        is_settled() & all_not_null("customer_id", "amount")
    ).select("customer_id", to_cents(F.abs("amount")).alias("cents"))
    return sigma_clip(abs_amounts, "customer_id", "cents", sigmas).select(
        "customer_id",
        F.col("value_count").alias("amount_count"),
        "kept_count",
        (F.col("mean") / 100).alias("mean_amount"),
        (F.col("stddev") / 100).alias("stddev_amount"),
        from_cents(F.col("max_kept")).alias("max_kept_amount"),
    )
