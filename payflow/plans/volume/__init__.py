"""Payment volume plans and their reference SQL queries."""
