"""Settlement delay prediction using robust regression on the log of the delay.

A few transactions take days instead of minutes. Clipping delays and residuals keeps these outliers
from inflating every prediction, so the model predicts the typical delay rather than the mean.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payflow import storage
from payflow.models.holdout import Evaluation, HoldoutWeek, report
from payflow.models.linear import (
    BASE_SCORE,
    LABEL,
    AMOUNT_FEATURE_CAP,
    SCORE,
    Coefficients,
    CustomerLinearModel,
    aggregate_transactions,
    transaction_detail_aggregates,
)
from payflow.reports.lifecycle import settlement_delays

# Pseudo-count of zero-residual transactions that shrinks each customer's offset towards zero.
_PRIOR_TRANSACTIONS = 2.0


def train(
    delays: DataFrame,
    amount_cap: float | None = AMOUNT_FEATURE_CAP,
    clip_quantiles: tuple[float, float] = (0.025, 0.975),
    max_residual: float = 1.5,
) -> CustomerLinearModel:
    """Train the model on transactions labelled with ``delay_ms``.

    Regression labels are winsorized at ``clip_quantiles``, and the residuals used for customer
    offsets are clipped to +/- ``max_residual``. Pass ``(0, 1)`` and infinity to disable clipping.
    """
    labelled = delays.withColumn(LABEL, F.log1p("delay_ms"))
    count, mean, bounds = labelled.agg(
        F.count("*"),
        F.avg(LABEL),
        F.percentile_approx(LABEL, [*map(float, clip_quantiles)], 1_000),
    ).first()
    if not count or bounds[0] == bounds[1]:
        base_model = Coefficients(mean or 0.0)
    else:
        clipped = labelled.withColumn(LABEL, _clip(F.col(LABEL), *bounds))
        base_model = Coefficients.fit(clipped, "gaussian", count, amount_cap)
    residual = _clip(F.col(LABEL) - F.col(BASE_SCORE), -max_residual, max_residual)
    offset = F.sum(residual) / (F.count("*") + _PRIOR_TRANSACTIONS)
    return CustomerLinearModel.fit(labelled, base_model, offset)


def _clip(value: Column, lower: float, upper: float) -> Column:
    return F.greatest(F.lit(lower), F.least(F.lit(upper), value))


def predict(model: CustomerLinearModel, transactions: DataFrame) -> DataFrame:
    """Add the predicted settlement delay as ``predicted_ms``."""
    delay = F.expm1(F.greatest(F.col(SCORE), F.lit(0.0)))
    return model.score(transactions).withColumn("predicted_ms", delay).drop(SCORE)


def train_and_evaluate(events: DataFrame, folder: str) -> Evaluation:
    """Train on all but the latest week, save the model, then reload and evaluate it on that week.

    Reports the mean absolute error of ln(1 + delay) for the model and for a baseline that always
    predicts the training median.
    """
    delays = storage.materialize(
        settlement_delays(events, **transaction_detail_aggregates()), "delays"
    )
    is_holdout = HoldoutWeek.latest_of(delays, "created_at").holds("created_at")
    train_df = delays.filter(~is_holdout)
    train(train_df).save(folder)
    scored = predict(
        CustomerLinearModel.load(events.sparkSession, folder), delays.filter(is_holdout)
    )
    predictions = storage.materialize(scored.select("id", "delay_ms", "predicted_ms"))

    def mean_absolute_log_error(predicted: Column) -> Column:
        return F.avg(F.abs(F.log1p(predicted) - F.log1p("delay_ms")))

    median = train_df.agg(F.percentile_approx("delay_ms", 0.5)).first()[0]
    metrics = predictions.agg(
        F.count("*").alias("transactions"),
        mean_absolute_log_error(F.col("predicted_ms")).alias("model_error"),
        mean_absolute_log_error(F.lit(median).cast("double")).alias("median_error"),
    )
    return report(predictions, metrics.first().asDict(), folder)


def apply_saved(events: DataFrame, folder: str) -> DataFrame:
    """Predict the delay of each timestamped transaction, settled or not, with the saved model."""
    model = CustomerLinearModel.load(events.sparkSession, folder)
    return predict(model, aggregate_transactions(events)).select("id", "predicted_ms")
