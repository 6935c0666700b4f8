"""Sinks: Parquet and CSV dataset writers, and the topic publisher."""
