"""Anomaly scoring of settled transactions against per-customer baselines.

Three signals are modelled as normal distributions per customer, on a log scale: the amount, and
the trailing week's total and count. Estimates for customers with little history are shrunk towards
a population prior. The fourth signal is the rarity of the hour of day across the feed.

Each signal yields a surprisal: its negative log-likelihood relative to the most likely value. The
per-customer signals only contribute above their mean. The anomaly score is the sum of the
surprisals, so it can be broken down by signal.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payflow import storage
from payflow.functions.status import is_settled
from payflow.functions.time import DAY, HOUR, utc_hour
from payflow.models.holdout import Evaluation, report
from payflow.operators.lookup import lookup_join
from payflow.reports.customers import TRAILING_WEEK

_SIGNALS = {
    "amount": "abs_amount",
    "week_total": TRAILING_WEEK.sum_as,
    "week_count": TRAILING_WEEK.count_as,
}
# Weight of the population prior, as a pseudo-count of transactions per customer.
_PRIOR_TRANSACTIONS = 3
# Log-scale variance floor, equivalent to a standard deviation of about 10%.
_MIN_VARIANCE = 0.01


def build_observations(transactions: DataFrame) -> DataFrame:
    """Deduplicate settled transactions and add trailing-week totals where ``created_at`` is set.

    Keeps one row per id, resolving conflicts by the largest absolute amount. Rows with a null id
    are duplicates only if all their other columns match.
    """
    details = F.struct("amount", "customer_id", "currency", "created_at", "settled_at")
    settled_df = (
        transactions.filter(is_settled())
        .groupBy("id", F.when(F.isnull("id"), details))
        .agg(
            F.max(F.struct(F.abs("amount").alias("size"), details.alias("own"))).alias(
                "report"
            )
        )
        .select("id", "report.own.*", F.col("report.size").alias(TRAILING_WEEK.amount))
    )
    deduplicated_df = storage.materialize(settled_df, "settled")
    undated_df = deduplicated_df.filter(F.isnull("created_at"))
    return TRAILING_WEEK.totals(deduplicated_df).unionByName(
        undated_df, allowMissingColumns=True
    )


@dataclass(frozen=True)
class BehaviourBaseline:
    """Per-customer and population moments of each signal, and the surprisal of each hour."""

    customers: DataFrame
    population: dict[str, list[float]]
    hour_surprises: list[float]
    review_above: float = math.inf

    @classmethod
    def fit(
        cls, observations: DataFrame, folder: str, review_fraction: float = 0.01
    ) -> BehaviourBaseline:
        """Fit on ``build_observations`` output, save to a new folder and return the reloaded model.

        The review threshold is set so that about ``review_fraction`` of the training rows exceed it.
        """
        spark = observations.sparkSession
        moments = [
            _moments(F.log1p(_SIGNALS[signal])).alias(_moments_column_name(signal))
            for signal in _SIGNALS
        ]
        with_customer_df = observations.filter(F.isnotnull("customer_id"))
        with_customer_df.groupBy("customer_id").agg(*moments).write.parquet(
            f"{folder}/customers"
        )
        customers = spark.read.parquet(f"{folder}/customers")

        global_stats = {
            "population": _compute_population_moments(customers),
            "hour_surprises": _compute_hourly_surprisal(observations),
        }
        scored_df = cls(customers, **global_stats).score(
            observations, learned_from=True
        )
        threshold = scored_df.agg(
            F.percentile_approx("anomaly_score", 1 - review_fraction, 2_000)
        ).first()[0]
        storage.write_json_atomic(
            spark,
            f"{folder}/shared.json",
            global_stats | {"review_above": threshold or 0.0},
        )
        return cls.load(spark, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> BehaviourBaseline:
        """Load a model saved by ``fit``."""
        global_stats = storage.read_json(spark, f"{folder}/shared.json")
        return cls(spark.read.parquet(f"{folder}/customers"), **global_stats)

    def score(self, observations: DataFrame, *, learned_from: bool) -> DataFrame:
        """Add ``anomaly_score``, ``main_signal`` (the largest contributor) and ``needs_review``.

        Set ``learned_from`` when scoring training rows. Each row is then excluded from its
        customer's moments (leave-one-out), so that an outlier cannot skew its own baseline.
        """
        surprisals = {
            signal: self._surprise(signal, learned_from) for signal in _SIGNALS
        }
        surprisals["hour"] = F.get(F.lit(self.hour_surprises), utc_hour("created_at"))
        components = F.col("parts")
        max_surprisal = F.array_max("parts")
        score = sum(components[i] for i in range(len(surprisals)))
        main_signal = F.get(
            F.lit(list(surprisals)),
            (F.array_position(components, max_surprisal) - 1).cast("int"),
        )
        return (
            lookup_join(observations, self.customers, "customer_id")
            .withColumns(
                {f"log_{signal}": F.log1p(name) for signal, name in _SIGNALS.items()}
            )
            .withColumn("parts", F.array(*map(F.zeroifnull, surprisals.values())))
            .select(
                *observations.columns,
                score.alias("anomaly_score"),
                F.when(max_surprisal > 0, main_signal).alias("main_signal"),
                (score > self.review_above).alias("needs_review"),
            )
        )

    def _surprise(self, signal: str, learned_from: bool) -> Column:
        x = F.col(f"log_{signal}")
        customer_moments = F.col(_moments_column_name(signal))
        prior_mean, prior_mean_square = self.population[signal]

        def smooth_moment(name: str, row_value: Column, prior: float) -> Column:
            customer_total = (
                customer_moments[name] - row_value
                if learned_from
                else customer_moments[name]
            )
            return F.zeroifnull(customer_total) + _PRIOR_TRANSACTIONS * prior

        count = smooth_moment("n", F.lit(1), 1)
        mean = smooth_moment("sum", x, prior_mean) / count
        variance = (
            smooth_moment("squares", x * x, prior_mean_square) / count - mean * mean
        )
        surprisal = (x - mean) ** 2 / (2 * F.greatest(variance, F.lit(_MIN_VARIANCE)))
        return F.when(x > mean, surprisal)


def _moments_column_name(signal: str) -> str:
    return f"{signal}_moments"


def _moments(x: Column) -> Column:
    return F.struct(
        F.count(x).alias("n"), F.sum(x).alias("sum"), F.sum(x * x).alias("squares")
    )


def _compute_population_moments(customers: DataFrame) -> dict[str, list[float]]:
    """Return each signal's mean and mean square, weighting customers equally so none dominates."""

    def average_moment(signal: str, moment: str) -> Column:
        return F.zeroifnull(
            F.avg(
                F.try_divide(
                    f"{_moments_column_name(signal)}.{moment}",
                    f"{_moments_column_name(signal)}.n",
                )
            )
        )

    means = (
        F.array(average_moment(s, "sum"), average_moment(s, "squares")).alias(s)
        for s in _SIGNALS
    )
    return customers.agg(*means).first().asDict()


def _compute_hourly_surprisal(observations: DataFrame) -> list[float]:
    counts_by_hour = dict(
        observations.groupBy(utc_hour("created_at")).count().collect()
    )
    smoothed_counts = [counts_by_hour.get(hour, 0) + 1 for hour in range(DAY // HOUR)]
    return [math.log(max(smoothed_counts) / count) for count in smoothed_counts]


def train_and_evaluate(transactions: DataFrame, folder: str) -> Evaluation:
    """Fit a baseline on the settled transactions, save it, and score those transactions."""
    observations = storage.materialize(build_observations(transactions), "observed")
    model = BehaviourBaseline.fit(observations, folder)
    metrics = {"transactions": observations.count(), "review_above": model.review_above}
    return report(model.score(observations, learned_from=True), metrics, folder)


def apply_saved(transactions: DataFrame, folder: str) -> DataFrame:
    """Score new settled transactions. Include the preceding week for complete trailing totals."""
    model = BehaviourBaseline.load(transactions.sparkSession, folder)
    return model.score(build_observations(transactions), learned_from=False)
