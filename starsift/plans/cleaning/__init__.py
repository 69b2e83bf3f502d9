"""Raw review cleaning."""
