"""Continuous ingest of recording files with Structured Streaming."""
