"""Per-sensor time series and health checks."""
