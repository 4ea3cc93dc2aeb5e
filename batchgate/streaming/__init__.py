"""Structured Streaming jobs: drop counts, verdicts and ingest as rows land."""
