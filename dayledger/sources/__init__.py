"""Readers: stored tables, staged CSV text, published CSV, relational tables."""
