"""Structured Streaming jobs: restartable loads and continuously maintained aggregates."""
