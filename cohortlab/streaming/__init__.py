"""Structured Streaming jobs over the append-only call log."""
