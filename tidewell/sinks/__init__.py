"""Sinks: log lines as text, tables as Parquet, and user-supplied output code."""
