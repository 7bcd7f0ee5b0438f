"""Trend analysis of daily pollutant levels."""
