"""Data sources: stored tables, topics, table replays and synthetic transactions."""
