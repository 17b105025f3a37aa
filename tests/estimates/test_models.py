"""Tests that models beat simple baselines on a holdout week without data leakage."""

from __future__ import annotations

import math
import random
from datetime import timedelta
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from payflow.functions.time import DAY, HOUR, add_duration
from payflow.models import (
    anomalies,
    failure_risk,
    load_forecast,
    segments,
    settlement_delay,
)
from payflow.models.holdout import HoldoutWeek, read_metrics
from payflow.models.linear import CustomerLinearModel
from payflow.schemas import PAYMENT_EVENT, TRANSACTION_EVENT
from payflow.sources.tables import PAYMENT_EVENTS, TRANSACTION_EVENTS
from tests.support import (
    utc_time,
    multiset,
    collect_multiset,
    make_payment,
    collect_rows,
    transaction,
)


@pytest.fixture(scope="module")
def events(spark, data_root):
    return TRANSACTION_EVENTS.read(spark, data_root / "sf0.01")


def override_in_latest_week(events_df, column, value):
    in_holdout_week = HoldoutWeek.latest_of(events_df, "created_at").holds("created_at")
    holdout_flags_df = events_df.groupBy("id").agg(
        F.bool_and(in_holdout_week).alias("held_out")
    )
    override_expr = F.when(F.col("held_out"), value).otherwise(F.col(column))
    return events_df.join(holdout_flags_df, "id").withColumn(column, override_expr)


def test_failure_risk_ranks_failures_higher_without_label_leakage(
    spark, events, table, tmp_path
):
    model_dir = str(tmp_path / "model")
    predictions = collect_rows(
        failure_risk.train_and_evaluate(events, model_dir).predictions
    )
    failed_scores, settled_scores = (
        np.array([p for _, f, p in predictions if f is label])
        for label in (True, False)
    )
    roc_auc = (failed_scores[:, None] > settled_scores).mean()
    assert roc_auc > 0.7
    assert read_metrics(spark, model_dir)["roc_auc"] == pytest.approx(
        roc_auc, abs=0.005
    )
    labelled_scores = [*failed_scores, *settled_scores]
    assert fmean(labelled_scores) == pytest.approx(
        len(failed_scores) / len(labelled_scores), abs=0.03
    )

    relabelled_df = override_in_latest_week(events, "status", F.lit("Failed"))
    rescored_df = failure_risk.train_and_evaluate(
        relabelled_df, str(tmp_path / "again")
    ).predictions
    actual = dict(collect_rows(rescored_df, "id", "failure_probability"))
    assert actual == pytest.approx(
        {id: probability for id, _, probability in predictions}, rel=1e-3
    )

    unseen_df = table(
        TRANSACTION_EVENT,
        [{}, transaction(utc_time("09:00"), "99999999", currency="?")],
    )
    predictions_df = failure_risk.predict(
        CustomerLinearModel.load(spark, model_dir), unseen_df
    )
    assert [
        0 < p < 1 for (p,) in collect_rows(predictions_df, "failure_probability")
    ] == [True, True]


def test_settlement_delay_beats_median_baseline_without_label_leakage(events, tmp_path):
    evaluation = settlement_delay.train_and_evaluate(events, str(tmp_path / "model"))
    predictions = collect_rows(evaluation.predictions)
    log_mae = fmean(
        abs(math.log1p(predicted) - math.log1p(delay))
        for _, delay, predicted in predictions
    )
    assert evaluation.quality["model_error"] == pytest.approx(log_mae)
    assert log_mae < 0.75 * evaluation.quality["median_error"]

    delayed_settled_at = F.when(
        F.col("settled_at") >= F.col("created_at"), add_duration("settled_at", DAY)
    )
    delayed_df = override_in_latest_week(events, "settled_at", delayed_settled_at)
    rescored_df = settlement_delay.train_and_evaluate(
        delayed_df, str(tmp_path / "again")
    ).predictions
    actual = dict(collect_rows(rescored_df, "id", "predicted_ms"))
    assert actual == pytest.approx(
        {id: predicted for id, _, predicted in predictions}, rel=0.01
    )


def test_single_label_value_yields_constant_model(table, tmp_path):
    rows = [
        transaction(utc_time("09:00", d), id=str(d), settled_at=utc_time("09:01", d))
        for d in (0, 9)
    ]
    events_df = table(TRANSACTION_EVENT, rows)
    risks_df = failure_risk.train_and_evaluate(
        events_df, str(tmp_path / "risk")
    ).predictions
    assert collect_rows(risks_df) == [("9", False, pytest.approx(0.3, abs=0.1))]
    delays_df = settlement_delay.train_and_evaluate(
        events_df, str(tmp_path / "delay")
    ).predictions
    assert collect_rows(delays_df) == [("9", 60_000, pytest.approx(60_000))]


@pytest.mark.parametrize("count", [2, 49, 51])
def test_regression_fits_small_training_sets(table, count):
    rows = [
        transaction(
            utc_time("09:00"),
            [1, 900][n % 2],
            id=str(n),
            status=["Settled", "Failed"][n % 2],
        )
        for n in range(count)
    ]
    model = failure_risk.train(
        failure_risk.labelled_transactions(table(TRANSACTION_EVENT, rows))
    )
    assert model.base.per_log_amount > 0


def test_learns_per_currency_effects_at_high_cardinality(table):
    statuses = ["Settled", "Failed"]
    rows = [
        transaction(
            utc_time("09:00"),
            n % 7,
            id=str(n),
            currency=f"C{n % 200}",
            status=statuses[n % 2],
        )
        for n in range(2_800)
    ]
    labelled_df = failure_risk.labelled_transactions(table(TRANSACTION_EVENT, rows))
    predictions_df = failure_risk.predict(failure_risk.train(labelled_df), labelled_df)
    predictions = collect_rows(predictions_df, "failed", "failure_probability")
    assert all((probability > 0.5) == failed for failed, probability in predictions)


def test_load_forecast_trains_on_history_before_long_gap(table, tmp_path):
    history = [make_payment(utc_time("09:00", day)) for day in range(28)] * 3
    payments_df = table(
        PAYMENT_EVENT, [*history, make_payment(utc_time("09:00", day=100))]
    )
    predictions = collect_rows(
        load_forecast.train_and_evaluate(payments_df, str(tmp_path)).predictions
    )
    assert [
        forecast for start, _, forecast in predictions if start.hour == 9
    ] == pytest.approx([3] * 7)


def test_one_anomaly_score_per_settled_transaction(table, tmp_path):
    duplicate_id_rows = [
        transaction(utc_time("09:00"), amount, id="a") for amount in (5, 5, 6)
    ]
    null_id_rows = [
        transaction(utc_time("09:00"), amount, id=None) for amount in (5, 5, -5)
    ]
    null_id_rows.append(transaction(utc_time("09:00"), 5, id=None, currency="EUR"))
    evaluation = anomalies.train_and_evaluate(
        table(TRANSACTION_EVENT, duplicate_id_rows + null_id_rows), str(tmp_path)
    )
    assert collect_multiset(
        evaluation.predictions, "id", "amount", "currency"
    ) == multiset(
        ("a", 6, "GBP"), (None, 5, "GBP"), (None, -5, "GBP"), (None, 5, "EUR")
    )


@pytest.mark.parametrize("flooded", [False, True])
def test_load_forecast_beats_constant_baseline(
    spark, data_root, odd_data, tmp_path, flooded
):
    payments_df = PAYMENT_EVENTS.read(
        spark, odd_data if flooded else data_root / "sf0.01"
    )
    evaluation = load_forecast.train_and_evaluate(payments_df, str(tmp_path))
    predictions = collect_rows(evaluation.predictions)
    mae = fmean(abs(forecast - actual) for _, actual, forecast in predictions)
    assert len(predictions) == 168 and evaluation.quality[
        "model_error"
    ] == pytest.approx(mae)
    assert mae < 0.7 * evaluation.quality["flat_error"]


def test_load_forecast_preserves_seasonality_during_outage(table, tmp_path):
    history = [
        make_payment(utc_time(time, day))
        for day in range(14)
        for time in ("09:00", "09:30", "17:00")
    ]
    payments_df = table(
        PAYMENT_EVENT,
        [*history, make_payment(utc_time("03:00", day=20)), make_payment(None)],
    )
    predictions = collect_rows(
        load_forecast.train_and_evaluate(payments_df, str(tmp_path)).predictions
    )
    assert sum(actual for _, actual, _ in predictions) == 1
    for start, _, forecast in predictions:
        assert forecast == pytest.approx({9: 2, 17: 1}.get(start.hour, 0))


def test_segment_clusters_are_compact_ordered_and_persisted(spark, events, tmp_path):
    predictions = collect_rows(
        segments.train_and_evaluate(events, str(tmp_path)).predictions
    )
    points = np.array([row[1:3] for row in predictions])
    labels = np.array([row[3] for row in predictions])
    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(4)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert list(centroids[:, 1]) == sorted(centroids[:, 1])
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.99
    assert ((points - centroids[labels]) ** 2).sum() <= 0.5 * len(points) * points.var(
        axis=0
    ).sum()
    saved_centroids = segments.Segments.load(spark, str(tmp_path)).centres
    assert np.allclose(saved_centroids, centroids, atol=0.01)


def test_one_segment_per_distinct_point_when_fewer_points_than_clusters(
    table, tmp_path
):
    rows = [
        transaction(utc_time("09:00"), amount, customer_id)
        for customer_id, amount in [("a", 9), ("b", -9), ("c", 1)]
    ]
    predictions_df = segments.train_and_evaluate(
        table(TRANSACTION_EVENT, rows), str(tmp_path)
    ).predictions
    assert dict(collect_rows(predictions_df, "customer_id", "segment")) == {
        "a": 1,
        "b": 1,
        "c": 0,
    }


def test_anomaly_scores_are_relative_to_customer_baseline(table, tmp_path):
    rng = random.Random(9)
    baseline_rows = [
        transaction(
            utc_time("09:00")
            + timedelta(days=rng.randrange(40), minutes=rng.randrange(480)),
            base_amount + rng.randrange(base_amount // 2),
            customer_id,
            id=f"{customer_id}-{i}",
        )
        for customer_id, base_amount in [
            ("small", 10),
            ("medium", 100),
            ("large", 1_000),
        ]
        for i in range(300)
    ]
    injected_rows = [
        transaction(utc_time("12:00", day=30), 1_200, "small", id="too_large"),
        transaction(
            utc_time("12:00", day=30) - 9 * HOUR, 1_200, "large", id="at_night"
        ),
        transaction(utc_time("12:00", day=30), 1_200, "large", id="ordinary"),
        transaction(None, None, None, id="unknown"),
    ]
    events_df = table(TRANSACTION_EVENT, baseline_rows + injected_rows)
    predictions_df = anomalies.train_and_evaluate(events_df, str(tmp_path)).predictions
    rows_by_id = {row["id"]: row for row in predictions_df.toArrow().to_pylist()}
    assert len(rows_by_id) == len(baseline_rows + injected_rows)
    assert (
        max(rows_by_id, key=lambda id: rows_by_id[id]["anomaly_score"]) == "too_large"
    )
    assert (
        rows_by_id["too_large"]["main_signal"] == "amount"
        and rows_by_id["too_large"]["needs_review"]
    )
    assert rows_by_id["at_night"]["main_signal"] == "hour"
    assert (
        not rows_by_id["ordinary"]["needs_review"]
        and rows_by_id["unknown"]["anomaly_score"] == 0
    )
    assert sum(row["needs_review"] for row in rows_by_id.values()) == pytest.approx(
        9, abs=1
    )
