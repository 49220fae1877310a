"""Batch jobs that write snapshots and tables. Each job is safe to rerun after a failure."""
