"""Data sources and sinks: stored objects, saved response pages and named output tables."""
