"""Review text length and content analysis."""
