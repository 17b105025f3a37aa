"""A linear model on features available at transaction creation, plus offset lookup tables.

Transactions with similar features are first aggregated into weighted bins in a single pass. The
regression then iterates over the bins, whose number does not grow with the feed.

Customer ids and dirty currency strings are too high-cardinality for a coefficient vector, which
every task would have to hold in memory. Their effects are fitted afterwards on the residuals with
one aggregation each, stored as tables, and shrunk towards zero where there is little history.
Unseen values get a zero offset.
"""

from __future__ import annotations

import string
from dataclasses import asdict, dataclass, field

from pyspark.ml import Pipeline
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payflow import storage
from payflow.functions.columns import alias_columns
from payflow.functions.nulls import all_not_null
from payflow.functions.time import utc_hour, utc_weekday
from payflow.operators.lookup import lookup_join
from payflow.schemas import TEXT

LABEL = "label"
BASE_SCORE = "base_score"
SCORE = "score"
# Default cap on amounts, so that a few extreme outliers do not dominate the coefficient.
AMOUNT_FEATURE_CAP = 20_000.0

_BINS_PER_LOG_AMOUNT = 4
# Inverse variance of the normal prior on each coefficient.
_COEFFICIENT_PRECISION = 2.0


def transaction_detail_aggregates() -> dict[str, Column]:
    """Return aggregates that select a transaction's details regardless of row status or order."""
    return {
        "amount": F.max(F.abs("amount")),
        "currency": F.min("currency"),
        "customer_id": F.min("customer_id"),
    }


def aggregate_transactions(events: DataFrame, **extra_aggregates: Column) -> DataFrame:
    """Return one row per timestamped transaction, with its details and ``extra_aggregates``."""
    aggregates = (
        {"created_at": F.min("created_at")}
        | transaction_detail_aggregates()
        | extra_aggregates
    )
    return (
        events.filter(all_not_null("id"))
        .groupBy("id")
        .agg(*alias_columns(aggregates))
        .filter(all_not_null("created_at"))
    )


@dataclass(frozen=True)
class Coefficients:
    """Coefficients for ``amount`` and ``created_at`` features. Intercept-only by default."""

    intercept: float
    per_log_amount: float = 0.0
    effects: dict[str, dict[str, float]] = field(default_factory=dict)
    largest_amount: float | None = None

    @classmethod
    def fit(
        cls,
        training_df: DataFrame,
        family: str,
        row_count: int,
        amount_cap: float | None,
    ) -> Coefficients:
        """Fit a generalized linear regression of the given family to ``LABEL``.

        Amounts are capped at ``amount_cap`` unless it is None.
        """
        log_amount = _log_amount(amount_cap)
        binned_df = training_df.groupBy(
            *alias_columns(_categorical_features()),
            F.floor(log_amount * _BINS_PER_LOG_AMOUNT),
        ).agg(
            F.avg(log_amount).alias("log_amount"),
            F.avg(LABEL).alias(LABEL),
            F.count("*").alias("weight"),
        )
        levels = F.array(
            *(
                F.concat_ws("=", F.lit(feature), feature)
                for feature in _categorical_features()
            )
        )
        stages = [
            CountVectorizer(inputCol="levels", outputCol="flags"),
            VectorAssembler(inputCols=["log_amount", "flags"], outputCol="features"),
            GeneralizedLinearRegression(
                family=family,
                weightCol="weight",
                regParam=_COEFFICIENT_PRECISION / row_count,
                tol=1e-3,
            ),
        ]
        input_df = binned_df.select(
            levels.alias("levels"), "log_amount", LABEL, "weight"
        )
        with storage.materialized(input_df, "cells") as materialized_df:
            vectorizer, _, regression = (
                Pipeline(stages=stages).fit(materialized_df).stages
            )

        amount_coefficient, *level_coefficients = (
            regression.coefficients.toArray().tolist()
        )
        effects: dict[str, dict[str, float]] = {}
        for name, effect in zip(vectorizer.vocabulary, level_coefficients):
            feature, _, level = name.partition("=")
            effects.setdefault(feature, {})[level] = effect
        return cls(regression.intercept, amount_coefficient, effects, amount_cap)

    def score(self) -> Column:
        """Return the linear predictor, which is never null."""
        score = self.intercept + self.per_log_amount * _log_amount(self.largest_amount)
        for feature, effects in self.effects.items():
            effect_map = F.map_from_arrays(
                F.lit(list(effects)), F.lit(list(effects.values()))
            )
            score += F.zeroifnull(
                F.try_element_at(
                    effect_map, _categorical_features()[feature].cast(TEXT)
                )
            )
        return score


@dataclass(frozen=True)
class CustomerLinearModel:
    """A base linear model with offsets per ``currency`` and per ``customer_id``."""

    base: Coefficients
    offsets: dict[str, DataFrame]

    @classmethod
    def fit(
        cls, training_df: DataFrame, base: Coefficients, offset_agg: Column
    ) -> CustomerLinearModel:
        """Fit the offsets. ``offset_agg`` aggregates ``LABEL`` and ``BASE_SCORE`` per level."""
        model = cls(base, {})
        for name, level in _offset_levels().items():
            scored_df = model.score(training_df).withColumnRenamed(SCORE, BASE_SCORE)
            grouped = scored_df.filter(level.isNotNull()).groupBy(level.alias("level"))
            offsets_df = storage.materialize(
                grouped.agg(offset_agg.alias("offset")), name
            )
            model = cls(base, model.offsets | {name: offsets_df})
        return model

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> CustomerLinearModel:
        """Load a model written by ``save``."""
        base = Coefficients(**storage.read_json(spark, f"{folder}/coefficients.json"))
        offsets = {
            name: spark.read.parquet(f"{folder}/{name}") for name in _offset_levels()
        }
        return cls(base, offsets)

    def save(self, folder: str) -> None:
        """Write the model to ``folder``, which must not already contain one."""
        for name, offsets_df in self.offsets.items():
            offsets_df.write.parquet(f"{folder}/{name}")
        spark = self.offsets["customers"].sparkSession
        storage.write_json_atomic(
            spark, f"{folder}/coefficients.json", asdict(self.base)
        )

    def score(self, transactions: DataFrame) -> DataFrame:
        """Add a non-null ``SCORE`` column."""
        scored_df = transactions.withColumn(SCORE, self.base.score())
        for name, offsets_df in self.offsets.items():
            scored_df = lookup_join(
                scored_df.withColumn("level", _offset_levels()[name]),
                offsets_df,
                "level",
            )
            score = F.col(SCORE) + F.zeroifnull("offset")
            scored_df = scored_df.select(*transactions.columns, score.alias(SCORE))
        return scored_df


def _log_amount(amount_cap: float | None) -> Column:
    return F.log1p(
        F.least(F.abs(F.zeroifnull("amount")).cast("double"), F.lit(amount_cap))
    )


def _offset_levels() -> dict[str, Column]:
    currency = F.trim(F.coalesce("currency", F.lit("")))
    normalized_currency = F.translate(
        currency, string.ascii_lowercase, string.ascii_uppercase
    )
    return {"currencies": normalized_currency, "customers": F.col("customer_id")}


def _categorical_features() -> dict[str, Column]:
    return {
        "hour": utc_hour("created_at"),
        "weekday": utc_weekday("created_at"),
        "has_amount": F.isnotnull("amount"),
    }
