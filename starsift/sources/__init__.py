"""Readers and writers for Parquet tables, JSON payloads, CSV files and versioned tables."""
