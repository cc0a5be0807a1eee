"""Continuous ingest of the source with Structured Streaming."""
