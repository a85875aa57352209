"""Structured Streaming jobs that ingest topics and maintain streaming tables."""
