"""Status and outcome plans and their reference SQL queries."""
