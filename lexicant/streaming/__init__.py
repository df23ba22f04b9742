"""Structured Streaming jobs: continuous pair ingestion and review scoring."""
