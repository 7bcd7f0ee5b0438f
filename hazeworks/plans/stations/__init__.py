"""State enrichment and entity resolution for stations."""
