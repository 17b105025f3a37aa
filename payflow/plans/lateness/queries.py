"""Plans that measure the impact of late-arriving data on windowed jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payflow.reports import lateness as reports
from payflow.sources.tables import PAYMENT_EVENTS, TRANSACTION_EVENTS


def late_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return settled payments that arrived after their ten-minute window closed."""
    return reports.dropped_payments(PAYMENT_EVENTS.read(spark, data_dir))


def volume_late_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume windows affected by late data, with their emitted and corrected totals."""
    return reports.volume_corrections(PAYMENT_EVENTS.read(spark, data_dir))


def watermark_delay_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dropped rows and amounts per windowed job at watermark delays from zero to a week."""
    return reports.delay_costs(
        PAYMENT_EVENTS.read(spark, data_dir), TRANSACTION_EVENTS.read(spark, data_dir)
    )
