"""Readers and writers: Parquet tables, CSV files, saved weather responses."""
