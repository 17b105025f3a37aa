"""Customer plans and their reference SQL queries."""
