"""Readers and writers: Parquet tables, CSV files and exports, JSON feature records."""
