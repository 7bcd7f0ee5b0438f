"""Readers and writers for data directories, CSV, JSON, the Parquet warehouse and JDBC databases."""
