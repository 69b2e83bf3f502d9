"""File ingestion, exports and table storage."""
