"""Structured Streaming jobs: running profiles and streamed upload ingest."""
