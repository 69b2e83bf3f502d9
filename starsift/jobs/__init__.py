"""Batch jobs that compose operators and handle writes, reports and warnings."""
