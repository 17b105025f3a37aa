"""Plans for late-arriving data and their reference SQL queries."""
