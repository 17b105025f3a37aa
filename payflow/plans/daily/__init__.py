"""Daily aggregation plans and their reference SQL queries."""
