"""Readers and writers: Parquet tables, raw CSV lines, the store and CSV exports."""
