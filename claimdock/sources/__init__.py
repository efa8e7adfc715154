"""Readers and writers for CSV inboxes, Parquet tables and scratch space."""
