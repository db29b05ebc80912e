"""Readers and writers for Parquet and CSV tables, raw feed exports and versioned tables."""
