"""Batch and streaming analytics for payment and transaction feeds, on Apache Spark."""

__version__ = "0.2.0"
