"""Time-based holdout split and reporting of evaluation metrics."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payflow import storage
from payflow.functions.time import DAY, WEEK, to_micros, period_end

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class HoldoutWeek:
    """A seven-day holdout window ending on the latest UTC date in the data."""

    start_micros: int
    has_rows: bool

    @classmethod
    def latest_of(cls, df: DataFrame, time: str) -> HoldoutWeek:
        """Return the week ending on the latest UTC date in the ``time`` column."""
        end_micros = df.agg(F.unix_micros(period_end(F.max(time), DAY))).first()[0]
        return (
            cls(0, False)
            if end_micros is None
            else cls(end_micros - to_micros(WEEK), True)
        )

    def holds(self, time: str) -> Column:
        """Return a predicate matching the holdout rows, which must be excluded from training."""
        return F.unix_micros(time) >= self.start_micros


@dataclass(frozen=True)
class Evaluation:
    """A newly trained model's predictions and metrics on the evaluation data."""

    predictions: DataFrame
    quality: dict[str, Any]


def report(predictions: DataFrame, metrics: dict[str, Any], folder: str) -> Evaluation:
    """Log the metrics and save them to ``quality.json`` in the model folder."""
    _log.info("quality of %s: %s", folder, metrics)
    storage.write_json_atomic(
        predictions.sparkSession, f"{folder}/quality.json", metrics
    )
    return Evaluation(predictions, metrics)


def read_metrics(spark: SparkSession, folder: str) -> dict[str, Any]:
    """Read the metrics saved by ``report``."""
    return storage.read_json(spark, f"{folder}/quality.json")
