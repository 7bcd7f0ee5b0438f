"""Models fitted to the daily fact table."""
