"""Structured Streaming forms of ingest, alerting, live summaries and reviews."""
