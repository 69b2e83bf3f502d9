"""Review ingestion from the landed app store feeds."""
