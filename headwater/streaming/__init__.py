"""Structured Streaming jobs that incrementally update lineage and configuration tables."""
