"""Queries that fetch bars for the watchlists and write them to the landing folder."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barmill.functions.times import parse_utc_time
from barmill.jobs.ingest import land_snapshot
from barmill.operators import ingestion
from barmill.operators.joins import filter_by_tickers
from barmill.plans.inputs import RUN_TIME, build_feed_source, stored_prices
from barmill.runtime import create_scratch_folder
from barmill.schemas import BRONZE_COLUMNS, BRONZE_NUMBER_COLUMNS, LINE_ORDER_COLUMNS
from barmill.sources.datasets import read_input
from barmill.sources.landing import LandingFolder
from barmill.sources.quotes import union_feeds_by_name
from barmill.sources.watchlists import members


def ingest_land_snapshot(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    landing_folder: str | None = None,
) -> DataFrame:
    """Write the bars for all watchlist entries to a single CSV snapshot and read it back."""
    landing = LandingFolder(spark, landing_folder or create_scratch_folder(spark))
    watchlists = read_input(spark, data_dir, "watchlists")
    snapshot = land_snapshot(
        watchlists, build_feed_source(spark, data_dir), run_time, landing
    )
    column_casts = {
        **{name: F.col(name).cast("double") for name in BRONZE_NUMBER_COLUMNS},
        "volume": F.col("volume").cast("bigint"),
        "ingested_at": parse_utc_time(F.col("ingested_at")),
    }
    lines = landing.read_fields(snapshot.name).withColumns(column_casts)
    return lines.select(F.lit(snapshot.name).alias("blob_name"), *BRONZE_COLUMNS)


def ingest_status(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the fetch status (ok, empty or failed) and bar count for each watchlist entry."""
    requests = ingestion.build_fetch_requests(
        read_input(spark, data_dir, "watchlists"), run_time
    )
    fetch_result = build_feed_source(spark, data_dir).deliver(requests, run_time)
    outcomes = ingestion.compute_fetch_outcomes(requests, fetch_result)
    return ingestion.join_entry_outcomes(requests, outcomes).drop("error")


def ingest_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full feed history for every ticker on a watchlist."""
    feed = read_input(spark, data_dir, "quote_feed")
    return filter_by_tickers(feed, members(read_input(spark, data_dir, "watchlists")))


def ingest_lookback(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the quotes within each watchlist entry's lookback period, ignoring outages."""
    requests = ingestion.build_fetch_requests(
        read_input(spark, data_dir, "watchlists"), run_time
    )
    quotes = ingestion.join_quotes_in_period(
        requests, read_input(spark, data_dir, "quote_feed")
    )
    return quotes.select(*LINE_ORDER_COLUMNS, "ticker", "start", "trade_date")


def tag_lineage(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Convert the full feed to Bronze, with dates at local midnight and an ingestion timestamp."""
    feed = read_input(spark, data_dir, "quote_feed")
    return ingestion.tag_lineage(feed, run_time).select("quote_id", *BRONZE_COLUMNS)


def union_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the quote feed and stored prices by column name, recording the source in ``feed``."""
    quotes = read_input(spark, data_dir, "quote_feed").withColumnRenamed(
        "trade_date", "date"
    )
    return union_feeds_by_name(
        quotes.withColumn("feed", F.lit("quote_feed")),
        stored_prices(spark, data_dir).withColumn("feed", F.lit("stored_prices")),
    )
