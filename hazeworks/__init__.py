"""Spark jobs for air-pollution monitoring networks, from raw API page ingestion to reporting."""

__version__ = "0.1.0"
