"""Readers for feed lines, topic records, commit logs and derived record streams."""
