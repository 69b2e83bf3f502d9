"""App store listing analysis."""
