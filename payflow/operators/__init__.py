"""Reusable, domain-independent DataFrame operators that handle key skew."""
