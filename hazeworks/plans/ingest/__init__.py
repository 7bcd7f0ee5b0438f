"""Transform landed responses from the paginated API into flat extracts."""
