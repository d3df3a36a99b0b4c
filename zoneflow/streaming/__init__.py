"""Structured Streaming jobs: ping ingest, live minute analytics and the
incrementally maintained labelled feature table."""
