"""Structured Streaming jobs: feed de-duplication, live aggregates, continuous ingestion and refresh."""
