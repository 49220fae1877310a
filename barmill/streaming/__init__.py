"""Structured Streaming jobs that update tables incrementally.

Each job takes a streaming DataFrame and returns a ``DataStreamWriter``. The caller sets the
checkpoint location and trigger, then starts the query. Jobs are idempotent, so reprocessing a batch
after a failure is safe. There are no watermarks; only the alerts job drops and counts late rows.

Tables are partitioned by time and key hash, and each batch reads and rewrites only the affected
partitions. ``shards`` sets the number of hash partitions at table creation and defaults to the
session's number of shuffle partitions.
"""
