"""Readers and writers: Parquet tables, databases, CSV logs, workbooks and text exports."""
