"""Batch jobs that modify stored data. Each commits once, so it is safe to interrupt and rerun."""
