"""Structured Streaming jobs: incremental bronze loads and live monitors."""
