"""Bank rating analysis."""
