"""Structured Streaming jobs: the fact and its running aggregates kept current as rows arrive."""
