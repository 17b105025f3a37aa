"""Plans based on sketches and ML models. These have no reference SQL queries."""
