"""Predefined queries over a data directory containing the source tables.

A plan is a function that takes ``(spark, data_dir)`` and returns a DataFrame. It connects a report,
model or job to the tables in ``payflow.sources.tables``. Streaming plans replay those tables
through the production job, write to scratch directories under ``spark.checkpoint.dir``, and return
the output.

If a plan can be expressed in plain SQL, ``<plan>.sql`` next to its module holds the equivalent
DuckDB query.
"""
