"""Structured Streaming jobs that incrementally update tables as payload records arrive."""
