"""Week-ahead forecast of hourly settled payments: expected weekday total times hourly share."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payflow import storage
from payflow.functions.nulls import all_not_null
from payflow.functions.status import is_settled
from payflow.functions.time import (
    DAY,
    HOUR,
    WEEK,
    to_micros,
    period_start,
    utc_hour,
    utc_weekday,
)
from payflow.models.holdout import Evaluation, HoldoutWeek, report

# Exponential decay factor applied to a day's weight per week of age.
_WEEKLY_DECAY = 0.7
# A weekday whose total weight is far below this falls back to the overall daily mean.
_PRIOR_DAY_WEIGHT = 1e-6


@dataclass(frozen=True)
class LoadProfile:
    """Expected payments per UTC weekday (Monday first) and each hour's share of the daily total."""

    weekday_totals: list[float]
    hour_shares: list[float]

    @classmethod
    def fit(
        cls, hours: DataFrame, cutoff_micros: int, max_spike_ratio: float | None = 4
    ) -> LoadProfile:
        """Fit on hourly counts before ``cutoff_micros``, exponentially downweighting older days.

        Days without payments are treated as missing data rather than zero volume. Spikes such as
        bursts of resends are not expected to recur, so each count is capped at ``max_spike_ratio``
        times the weighted median for its hour of day. Pass None to disable the cap.
        """
        history_df = hours.filter(F.unix_micros("hour_start") < cutoff_micros)
        history_df = history_df.withColumn("day", period_start("hour_start", DAY))
        age_micros = F.lit(
            history_df.agg(F.unix_micros(F.max("day"))).first()[0]
        ) - F.unix_micros("day")
        history_df = history_df.withColumn(
            "weight", F.pow(F.lit(_WEEKLY_DECAY), age_micros / to_micros(WEEK))
        )

        median = F.percentile(
            "actual_count", 0.5, F.ceil(F.col("weight") / _PRIOR_DAY_WEIGHT)
        )
        count_cap = median.over(Window.partitionBy(utc_hour("hour_start"))) * F.lit(
            max_spike_ratio
        )
        history_df = history_df.withColumn(
            "weighted", F.col("weight") * F.least("actual_count", count_cap)
        )
        daily_df = history_df.groupBy("day", "weight").agg(
            F.sum("weighted").alias("weighted")
        )
        weekday_sums = (
            daily_df.groupBy(utc_weekday("day")).sum("weighted", "weight").collect()
        )
        hourly_sums = dict(
            history_df.groupBy(utc_hour("hour_start")).sum("weighted").collect()
        )

        weighted_total = sum(hourly_sums.values())
        weekday_totals = [
            weighted_total / (sum(weight for *_, weight in weekday_sums) or 1)
        ] * WEEK.days
        for weekday, weighted_count, weight in weekday_sums:
            prior = _PRIOR_DAY_WEIGHT * weekday_totals[weekday]
            weekday_totals[weekday] = (weighted_count + prior) / (
                weight + _PRIOR_DAY_WEIGHT
            )
        hour_shares = [
            hourly_sums.get(hour, 0) / (weighted_total or 1)
            for hour in range(DAY // HOUR)
        ]
        return cls(weekday_totals, hour_shares)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LoadProfile:
        """Load a profile written by ``save``."""
        return cls(**storage.read_json(spark, f"{folder}/profile.json"))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the profile to ``folder``, which must not already contain one."""
        storage.write_json_atomic(spark, f"{folder}/profile.json", asdict(self))

    def forecast(self, hour_start_col: str) -> Column:
        """Return the expected payment count for the hour starting at ``hour_start_col``."""
        day_total = F.get(F.lit(self.weekday_totals), utc_weekday(hour_start_col))
        return day_total * F.get(F.lit(self.hour_shares), utc_hour(hour_start_col))


def hourly_counts(payments: DataFrame) -> DataFrame:
    """Count settled payments per UTC hour, omitting hours with no payments."""
    return (
        payments.filter(is_settled() & all_not_null("settled_at"))
        .groupBy(period_start("settled_at", HOUR).alias("hour_start"))
        .agg(F.count("*").alias("actual_count"))
    )


def train_and_evaluate(payments: DataFrame, folder: str) -> Evaluation:
    """Train on all but the latest week, save the profile, and forecast each hour of that week.

    Reports the mean absolute error of the model and of a constant baseline, the previous week's mean.
    """
    spark = payments.sparkSession
    hourly_df = storage.materialize(hourly_counts(payments), "hours")
    holdout = HoldoutWeek.latest_of(hourly_df, "hour_start")
    LoadProfile.fit(hourly_df, holdout.start_micros).save(spark, folder)

    predictions = (
        _forecast_next_week(spark, folder, holdout.start_micros)
        .filter(F.lit(holdout.has_rows))
        .join(hourly_df.filter(holdout.holds("hour_start")), "hour_start", "left")
        .fillna(0, "actual_count")
        .select("hour_start", "actual_count", "forecast_count")
    )

    def mean_absolute_error(forecast: Column) -> Column:
        return F.avg(F.abs(forecast - F.col("actual_count")))

    micros_before_holdout = holdout.start_micros - F.unix_micros("hour_start")
    previous_week_df = hourly_df.filter(
        micros_before_holdout.between(1, to_micros(WEEK))
    ).agg(F.sum("actual_count"))
    baseline = (previous_week_df.first()[0] or 0) / (WEEK // HOUR)
    metrics_df = predictions.agg(
        mean_absolute_error(F.col("forecast_count")).alias("model_error"),
        mean_absolute_error(F.lit(baseline)).alias("flat_error"),
    )
    return report(predictions, metrics_df.first().asDict(), folder)


def apply_saved(payments: DataFrame, folder: str) -> DataFrame:
    """Forecast the seven UTC days following the date of the latest settled payment."""
    latest_week = HoldoutWeek.latest_of(payments.filter(is_settled()), "settled_at")
    forecast_df = _forecast_next_week(
        payments.sparkSession, folder, latest_week.start_micros + to_micros(WEEK)
    )
    return forecast_df.filter(F.lit(latest_week.has_rows))


def _forecast_next_week(
    spark: SparkSession, folder: str, start_micros: int
) -> DataFrame:
    hour_start = F.timestamp_micros(start_micros + F.col("id") * to_micros(HOUR))
    hourly_df = spark.range(WEEK // HOUR, numPartitions=1).select(
        hour_start.alias("hour_start")
    )
    profile = LoadProfile.load(spark, folder)
    return hourly_df.withColumn("forecast_count", profile.forecast("hour_start"))
