"""Machine learning models trained on reviews."""
