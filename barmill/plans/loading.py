"""Queries that load the warehouse: end-to-end runs, full reloads, appends and upserts."""

from contextlib import suppress
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barmill.jobs import incremental
from barmill.jobs.daily import run_daily, summarize_run, summarize_tickers
from barmill.jobs.progress import Milestone, Stopped, stop_at
from barmill.jobs.rebuild import (
    Layers,
    estimate_bucket_count,
    load_prices,
    rebuild_from_archive,
    rebuild_from_lines,
    stage_layer,
    verify_layers,
)
from barmill.jobs.top_up import top_up
from barmill.operators import merging, quality
from barmill.plans.inputs import (
    RUN_TIME,
    build_feed_source,
    read_latest_lines,
    read_latest_prices,
    stored_prices,
)
from barmill.runtime import checkpoint, finer_splits, create_scratch_folder
from barmill.schemas import BAR_KEY
from barmill.sources import warehouse
from barmill.sources.datasets import read_input
from barmill.sources.landing import LandingFolder

PERIODS_BY_PREFIX = {"raw_max": "max", "raw_ytd": "ytd", "raw": None}


def end_to_end_run(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the daily job from the watchlists to Silver and Gold, and return a one-row summary."""
    layers = _create_scratch_layers(spark)
    landing = LandingFolder(spark, create_scratch_folder(spark))
    watchlists = read_input(spark, data_dir, "watchlists")
    result = run_daily(
        watchlists, build_feed_source(spark, data_dir), run_time, landing, layers
    )
    return summarize_run(spark, result, layers)


def run_restart(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Test recovery by interrupting the daily job and rerunning it to completion.

    The job is stopped once while landing the snapshot and once between the Silver and Gold loads.
    """
    layers = _create_seeded_layers(spark, data_dir)
    landing = LandingFolder(spark, create_scratch_folder(spark))
    watchlists = read_input(spark, data_dir, "watchlists")
    run_job = partial(
        run_daily,
        watchlists,
        build_feed_source(spark, data_dir),
        run_time,
        landing,
        layers,
    )
    for milestone in (Milestone.PARTS_WRITTEN, Milestone.SILVER_PUBLISHED):
        with suppress(Stopped):
            run_job(stop_at(milestone))
    run_job()
    verify_layers(spark, layers)
    return warehouse.read(spark, layers.gold)


def warehouse_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed tables with stored prices, rebuild them from the latest snapshot, and read Gold back."""
    layers = _create_seeded_layers(spark, data_dir)
    with finer_splits(spark):
        rebuild_from_archive(read_input(spark, data_dir, "bronze_bars"), layers)
    return warehouse.read(spark, layers.gold)


def load_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload both tables and count pre-load, raw, Silver and Gold rows, per ticker and in total."""
    layers = _create_scratch_layers(spark)
    lines = read_latest_lines(spark, data_dir)
    with finer_splits(spark):
        rebuild_from_lines(lines, layers)
    tables_to_count = {
        "rows_before": stored_prices(spark, data_dir),
        "rows_raw": lines,
        "rows_silver": warehouse.read(spark, layers.silver),
        "rows_gold": warehouse.read(spark, layers.gold),
    }
    return quality.append_total_row(quality.count_rows_per_ticker(tables_to_count))


def prepare_for_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the stored prices for bulk loading, with uppercase column names and string dates."""
    return warehouse.prepare_for_sink(stored_prices(spark, data_dir))


def table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the latest snapshot's new days to a table of the stored prices, and read it back."""
    table = _create_scratch_layers(spark).silver
    warehouse.replace(prepare_for_sink(spark, data_dir), table)
    with finer_splits(spark):
        incremental.append_new_days(read_latest_prices(spark, data_dir), table)
    return warehouse.read(spark, table)


def table_truncate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate a table of the stored prices, load the latest snapshot into it, and read it back."""
    table = _create_scratch_layers(spark).silver
    warehouse.replace(stored_prices(spark, data_dir), table)
    warehouse.truncate(spark, table)
    with finer_splits(spark):
        warehouse.append(read_latest_prices(spark, data_dir), table)
    return warehouse.read(spark, table)


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest snapshot into the stored prices and tag each row with its merge action."""
    table = _create_scratch_layers(spark).silver
    warehouse.publish(spark, stage_layer(stored_prices(spark, data_dir), table))
    with finer_splits(spark):
        actions = incremental.upsert_silver(
            read_latest_prices(spark, data_dir), table
        ).actions
    silver = warehouse.read(spark, table)
    return silver.join(actions, list(BAR_KEY), "left").fillna({"action": "kept"})


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the Gold rows that the latest snapshot can affect, and read the table back."""
    layers = _create_seeded_layers(spark, data_dir)
    with finer_splits(spark):
        refreshed_keys = incremental.refresh_gold(
            read_latest_prices(spark, data_dir), layers.silver, layers.gold
        )
    refresh_flags = refreshed_keys.withColumn("refreshed", F.lit(True))
    gold = warehouse.read(spark, layers.gold)
    return gold.join(refresh_flags, list(BAR_KEY), "left").fillna({"refreshed": False})


def incremental_daily_run(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Update stored prices incrementally from the feed; return Gold with each ticker's action."""
    layers = _create_seeded_layers(spark, data_dir)
    landing = LandingFolder(spark, create_scratch_folder(spark))
    watchlists = read_input(spark, data_dir, "watchlists")
    actions = top_up(
        watchlists, build_feed_source(spark, data_dir), run_time, landing, layers
    ).actions
    gold = warehouse.read(spark, layers.gold)
    return gold.join(actions, "ticker", "left").fillna({"action": "kept"})


def multi_period_runs(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Load the full-history, year-to-date and per-watchlist periods under separate prefixes."""
    folder = create_scratch_folder(spark)
    watchlists = read_input(spark, data_dir, "watchlists")
    source = build_feed_source(spark, data_dir)
    summaries = []
    for prefix, period in PERIODS_BY_PREFIX.items():
        landing = LandingFolder(spark, folder, prefix)
        layers = _create_scratch_layers(spark)
        run_daily(watchlists, source, run_time, landing, layers, period=period)
        summaries.append(summarize_tickers(spark, landing, layers))
    return reduce(DataFrame.union, summaries)


def restatement_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect tickers whose stored closes were corrected or restated in the latest snapshot."""
    with finer_splits(spark):
        return checkpoint(
            merging.detect_restatements(
                *_read_stored_and_latest_prices(spark, data_dir)
            )
        )


def split_rebase_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust the stored prices for stock splits reported in the latest snapshot."""
    with finer_splits(spark):
        return merging.adjust_for_splits(
            *_read_stored_and_latest_prices(spark, data_dir)
        )


def _read_stored_and_latest_prices(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return stored_prices(spark, data_dir), read_latest_prices(spark, data_dir)


def _create_seeded_layers(spark: SparkSession, data_dir: str) -> Layers:
    layers = _create_scratch_layers(spark)
    prices = stored_prices(spark, data_dir)
    load_prices(prices, layers, n_buckets=estimate_bucket_count(spark, prices.count()))
    return layers


def _create_scratch_layers(spark: SparkSession) -> Layers:
    return Layers.in_database(warehouse.create_scratch_database(spark))
