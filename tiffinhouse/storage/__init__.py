"""Keyed Parquet tables and load cursors."""
