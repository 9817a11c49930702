"""Readers for the landing zone: Parquet landing tables and directories of raw files."""
