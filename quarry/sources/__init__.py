"""Scans and sinks: Parquet tables, CSV, ZIP archives of CSV, JSON-lines posts."""
