"""Crash-safe Parquet storage. Existing outputs are never overwritten."""
