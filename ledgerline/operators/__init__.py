"""Reusable DataFrame operators: cleaning, aggregation, profiling, statistics, models."""
