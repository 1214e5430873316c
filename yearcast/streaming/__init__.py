"""Structured Streaming jobs: incremental ingest, score monitoring and streaming scoring."""
