"""Structured Streaming jobs that update stored tables with exactly-once semantics, even for arbitrarily late data."""
