"""Approximate aggregation and ML plans, whose results have error bounds instead of exact values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payflow import storage
from payflow.models import (
    anomalies,
    failure_risk,
    load_forecast,
    segments,
    settlement_delay,
)
from payflow.plans.replaying import create_scratch_file_sink, run_windows_over_tables
from payflow.reports import sketches
from payflow.sources.tables import PAYMENT_EVENTS, TRANSACTION_EVENTS


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct paying customers per day and trailing week from stored daily sketches."""
    sketch_sink = create_scratch_file_sink(spark, sketches.CUSTOMER_SKETCH, "sketches")
    sketch_sink.write(
        sketches.daily_customer_sketches(PAYMENT_EVENTS.read(spark, data_dir))
    )
    return sketches.active_customers(sketch_sink.read(spark))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail quantiles of settled amounts per currency and day, to set limits."""
    return sketches.amount_quantiles(TRANSACTION_EVENTS.read(spark, data_dir))


def approx_settlement_delay_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly median and p95 settlement delay using a sketch held in streaming state."""
    window_fn = sketches.hourly_delay_quantiles
    return run_windows_over_tables(spark, data_dir, window_fn, TRANSACTION_EVENTS)


def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: customers with at least 0.5% of rows, which would skew a keyed job."""
    return sketches.heavy_hitter_customers(TRANSACTION_EVENTS.read(spark, data_dir))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into four segments by payment frequency and amount."""
    events_df = TRANSACTION_EVENTS.read(spark, data_dir)
    return segments.train_and_evaluate(
        events_df, storage.make_scratch_path(spark, "segments")
    ).predictions


def failure_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier weeks and predict failure probability for the latest week's transactions."""
    events_df = TRANSACTION_EVENTS.read(spark, data_dir)
    model_dir = storage.make_scratch_path(spark, "failure-risk")
    return failure_risk.train_and_evaluate(events_df, model_dir).predictions


def settlement_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual settlement delays for the latest week's transactions."""
    events_df = TRANSACTION_EVENTS.read(spark, data_dir)
    model_dir = storage.make_scratch_path(spark, "settlement-delay")
    return settlement_delay.train_and_evaluate(events_df, model_dir).predictions


def hourly_load_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the latest week's hourly payment counts from earlier traffic, alongside actuals."""
    payments_df = PAYMENT_EVENTS.read(spark, data_dir)
    model_dir = storage.make_scratch_path(spark, "load-forecast")
    return load_forecast.train_and_evaluate(payments_df, model_dir).predictions


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each settled transaction against its customer's baseline, with an anomaly reason."""
    events_df = TRANSACTION_EVENTS.read(spark, data_dir)
    model_dir = storage.make_scratch_path(spark, "normal-behaviour")
    return anomalies.train_and_evaluate(events_df, model_dir).predictions
