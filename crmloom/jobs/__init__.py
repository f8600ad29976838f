"""Batch jobs that write named tables. Each job is safe to rerun after an interruption."""
