"""Transaction failure prediction using logistic regression with per-customer offsets."""

from __future__ import annotations

import math
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payflow import storage
from payflow.functions.nulls import all_not_null
from payflow.functions.status import is_failed, is_outcome
from payflow.models.holdout import Evaluation, HoldoutWeek, report
from payflow.models.linear import (
    BASE_SCORE,
    LABEL,
    AMOUNT_FEATURE_CAP,
    SCORE,
    Coefficients,
    CustomerLinearModel,
    aggregate_transactions,
)

# Smoothing pseudo-count added to each customer's observed and expected failures and successes.
_PRIOR_OUTCOMES = 2.0
_ROC_STEPS = 10_000


def labelled_transactions(events: DataFrame) -> DataFrame:
    """Return one row per timestamped transaction; ``failed`` is null until it has an outcome."""
    return aggregate_transactions(
        events, failed=F.bool_or(F.when(is_outcome(), is_failed()))
    )


def train(
    transactions: DataFrame, amount_cap: float | None = AMOUNT_FEATURE_CAP
) -> CustomerLinearModel:
    """Train on labelled transactions. With a single class, the base model is intercept-only."""
    labelled_df = transactions.filter(all_not_null("failed")).withColumn(
        LABEL, F.col("failed").cast("double")
    )
    row_count, failure_count = labelled_df.agg(
        F.count("*"), F.count_if("failed")
    ).first()
    if failure_count in (0, row_count):
        base = Coefficients(
            math.log((failure_count + 1) / (row_count - failure_count + 1))
        )
    else:
        base = Coefficients.fit(labelled_df, "binomial", row_count, amount_cap)
    return CustomerLinearModel.fit(labelled_df, base, _log_odds_ratio())


def _probability(log_odds_col: str) -> Column:
    return 1 / (1 + F.exp(-F.col(log_odds_col)))


def _log_odds_ratio() -> Column:
    """Build an aggregate for the log ratio of a group's observed to predicted failure odds."""

    def smoothed_log_ratio(observed: Column, expected: Column) -> Column:
        return F.log(
            (F.sum(observed) + _PRIOR_OUTCOMES) / (F.sum(expected) + _PRIOR_OUTCOMES)
        )

    failed = F.col(LABEL)
    expected = _probability(BASE_SCORE)
    return smoothed_log_ratio(failed, expected) - smoothed_log_ratio(
        1 - failed, 1 - expected
    )


def predict(model: CustomerLinearModel, transactions: DataFrame) -> DataFrame:
    """Add a ``failure_probability`` column."""
    scored_df = model.score(transactions)
    return scored_df.withColumn("failure_probability", _probability(SCORE)).drop(SCORE)


def train_and_evaluate(events: DataFrame, folder: str) -> Evaluation:
    """Train on all but the latest week, then save, reload and evaluate the model on that week."""
    transactions = storage.materialize(labelled_transactions(events), "labelled")
    is_holdout = HoldoutWeek.latest_of(transactions, "created_at").holds("created_at")
    train(transactions.filter(~is_holdout)).save(folder)
    model = CustomerLinearModel.load(events.sparkSession, folder)
    scored_df = predict(model, transactions.filter(is_holdout))
    predictions = storage.materialize(
        scored_df.select("id", "failed", "failure_probability")
    )
    return report(
        predictions,
        _compute_metrics(predictions.filter(all_not_null("failed"))),
        folder,
    )


def apply_saved(events: DataFrame, folder: str) -> DataFrame:
    """Predict each timestamped transaction's failure probability with the saved model."""
    model = CustomerLinearModel.load(events.sparkSession, folder)
    return predict(model, aggregate_transactions(events)).select(
        "id", "failure_probability"
    )


def _compute_metrics(labelled_df: DataFrame) -> dict[str, Any]:
    summary_df = labelled_df.agg(
        F.count("*").alias("known_outcomes"),
        F.avg(F.col("failed").cast("int")).alias("failure_rate"),
        F.avg("failure_probability").alias("mean_probability"),
    )
    return summary_df.first().asDict() | {"roc_auc": _compute_roc_auc(labelled_df)}


def _compute_roc_auc(labelled_df: DataFrame) -> float | None:
    """Approximate ROC AUC from a histogram of the predicted probabilities."""
    histogram_df = labelled_df.groupBy(
        F.floor(F.col("failure_probability") * _ROC_STEPS)
    ).agg(F.count_if("failed"), F.count_if(~F.col("failed")))
    concordant_pairs = failures = successes = 0
    for _, bin_failures, bin_successes in sorted(histogram_df.collect()):
        concordant_pairs += bin_failures * (successes + bin_successes / 2)
        failures = failures + bin_failures
        successes = successes + bin_successes
    return concordant_pairs / (failures * successes) if failures and successes else None
