"""Readers and writers for input tables, saved files and the data lake's Parquet tables."""
