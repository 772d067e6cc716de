"""Structured Streaming jobs: continuous ingest of the trip message feed."""
