"""Readers and writers for Parquet tables, CSV directories and ZIP archives."""
