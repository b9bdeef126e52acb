"""Readers and writers: survey tables, bucket listings, raw text lines, the Parquet lake and CSV lookups."""
