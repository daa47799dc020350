"""Structured Streaming jobs: continuous bronze ingestion and a running daily summary."""
