"""Readers: Parquet tables by name, and CSV files bound to a schema by header name."""
