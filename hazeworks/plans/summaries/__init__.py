"""Sketches and samples for approximate queries on tables too large to scan frequently."""
