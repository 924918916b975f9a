"""Structured Streaming jobs: incremental loads of newly landed log files."""
