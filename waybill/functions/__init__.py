"""Helpers for timestamps, JSON records, aggregates and DataFrames. All run inside the JVM."""
