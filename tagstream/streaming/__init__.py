"""Structured Streaming jobs: topic ingest into the store, and the live chart datasets."""
