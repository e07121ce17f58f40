"""Readers and writers for source tables, stored Parquet tables and CSV files."""
