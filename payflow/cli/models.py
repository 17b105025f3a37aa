"""Commands for model training and batch scoring."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from payflow.cli import options
from payflow.cli.options import OUTPUT, Option, command
from payflow.models import (
    anomalies,
    failure_risk,
    load_forecast,
    segments,
    settlement_delay,
)
from payflow.schemas import PAYMENT, TRANSACTION, require_schema

# Maps each model name to its module and input schema.
_MODELS = {
    "anomalies": (anomalies, TRANSACTION),
    "failure-risk": (failure_risk, TRANSACTION),
    "load-forecast": (load_forecast, PAYMENT),
    "segments": (segments, TRANSACTION),
    "settlement-delay": (settlement_delay, TRANSACTION),
}
_MODEL_OPTIONS = (
    Option("kind", "which model", choices=list(_MODELS)),
    options.folder(
        "--feed", "typed Parquet files: payments for the forecast, else transactions"
    ),
)


@command(
    *_MODEL_OPTIONS, options.folder("--model", "a new folder for the model"), OUTPUT
)
def train(spark: SparkSession, given: Namespace) -> None:
    """Train a model on a stored feed, save it, and report its evaluation results."""
    model, _ = _MODELS[given.kind]
    options.deliver(
        model.train_and_evaluate(_read_feed(spark, given), given.model).predictions,
        given,
    )


@command(
    *_MODEL_OPTIONS, options.folder("--model", "the folder that train wrote"), OUTPUT
)
def score(spark: SparkSession, given: Namespace) -> None:
    """Apply a saved model to new rows."""
    model, _ = _MODELS[given.kind]
    options.deliver(model.apply_saved(_read_feed(spark, given), given.model), given)


def _read_feed(spark: SparkSession, given: Namespace) -> DataFrame:
    _, schema = _MODELS[given.kind]
    return require_schema(spark.read.parquet(given.feed), schema)
