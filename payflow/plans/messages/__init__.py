"""Topic and message plans and their reference SQL queries."""
