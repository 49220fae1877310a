"""Ingestion, cleaning, metrics and reports for daily price bars on Apache Spark.

The pipeline has three layers. Bronze stores raw bars in timestamped CSV snapshots. Silver stores
one typed, validated bar per ticker and day. Gold adds rolling metrics to each Silver row.
"""

__version__ = "0.2.0"
