"""Streaming pipelines and the committed totals table."""
