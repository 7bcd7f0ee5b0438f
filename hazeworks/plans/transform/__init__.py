"""Transform the flat extracts into the clean readings table."""
