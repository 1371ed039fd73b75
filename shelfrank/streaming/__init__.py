"""Streaming queries that maintain tables from clicks, invoices, ratings, requests and log files."""
