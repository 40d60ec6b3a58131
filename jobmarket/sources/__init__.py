"""Scans and sinks: Parquet tables, result pages, raw-zone and export CSV files."""
