"""Structured Streaming jobs over the feed: running totals, exact window emissions, count windows."""
