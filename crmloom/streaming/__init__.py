"""Structured Streaming jobs that update tables incrementally and never drop late data."""
