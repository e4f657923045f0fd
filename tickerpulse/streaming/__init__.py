"""Structured Streaming jobs: landing, incremental refresh, keyed merges and windows."""
