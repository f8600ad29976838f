"""Models fitted with Spark ML or with regression aggregates."""
