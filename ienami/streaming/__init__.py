"""Structured Streaming loads and incrementally maintained aggregates."""
