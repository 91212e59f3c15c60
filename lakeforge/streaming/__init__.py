"""Incremental jobs on Structured Streaming file sources (run to completion, then stop)."""
