"""Restartable streaming jobs, and stateful operators that Spark does not provide."""
