"""Data quality checks for raw reviews."""
