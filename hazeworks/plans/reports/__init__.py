"""Reports, views and dashboard tables over the star schema."""
