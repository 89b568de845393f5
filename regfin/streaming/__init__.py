"""Structured Streaming jobs: filing refresh and collection-state maintenance."""
