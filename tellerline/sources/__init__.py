"""Readers and writers for input tables, CSV files, Parquet tables and scratch storage."""
