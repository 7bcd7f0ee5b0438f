"""Resumable end-to-end refresh pipeline, from landed pages to the dashboard."""
