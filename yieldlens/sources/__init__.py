"""Readers for CSV exports, Parquet tables and the live feed."""
