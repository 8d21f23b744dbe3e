"""Readers and writers: Parquet tables, CSV exports, named tables and workspaces."""
