"""Watchlists: the comma-separated ticker lists and lookback periods that configure runs.

Entries are not trimmed or case-normalized. A null list has no entries.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SINGLE_ID = 1


def create_single_watchlist(
    spark: SparkSession, tickers: str, lookback: str | None = None
) -> DataFrame:
    """Create a single-row watchlist DataFrame for a run configured with only a ticker list."""
    return spark.range(1).select(
        F.lit(SINGLE_ID).cast("bigint").alias("watchlist_id"),
        F.lit(tickers).alias("tickers"),
        F.lit(lookback).cast("string").alias("lookback"),
    )


def entries(watchlists: DataFrame) -> DataFrame:
    """Return one row per entry, including empty and duplicate ones, with a 1-based ``entry_no``."""
    return watchlists.select(
        "watchlist_id",
        "lookback",
        F.posexplode(F.split("tickers", ",")).alias("index", "ticker"),
    ).select(
        "watchlist_id", (F.col("index") + 1).alias("entry_no"), "ticker", "lookback"
    )


def distinct_tickers() -> Column:
    """Return a watchlist's distinct tickers as an array."""
    return F.array_distinct(F.split("tickers", ","))


def members(watchlists: DataFrame) -> DataFrame:
    """Return one row per watchlist and distinct ticker."""
    return watchlists.select(
        "watchlist_id", F.explode(distinct_tickers()).alias("ticker")
    )
