"""Structured Streaming versions of ingest, cleaning and running aggregates."""
