"""Load and maintain the flat table and the star schema."""
