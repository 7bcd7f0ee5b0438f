"""Spatial analysis of PM2.5 concentrations."""
