"""Reports on the Gold table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barmill.jobs.rebuild import estimate_bucket_count, read_recent, stage_layer
from barmill.operators import reports
from barmill.operators.joins import filter_by_tickers
from barmill.operators.metrics import compute_latest_metrics, to_gold
from barmill.operators.ranking import with_global_position
from barmill.plans.inputs import AS_OF, compute_stored_metrics, stored_prices
from barmill.schemas import BAR_KEY
from barmill.sources import warehouse
from barmill.sources.datasets import read_input
from barmill.sources.watchlists import members


def ticker_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank tickers by mean daily return, with their peak metrics and trend signal."""
    return reports.rank_by_return(
        reports.peak_summary(compute_stored_metrics(spark, data_dir))
    )


def ticker_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank tickers by mean daily return, with their latest metrics and current trend signal."""
    return reports.rank_by_return(
        reports.current_summary(compute_stored_metrics(spark, data_dir))
    )


def movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank tickers by mean daily return, with their peak volatility and peak close."""
    return reports.rank_by_return(
        reports.movers(compute_stored_metrics(spark, data_dir)), "avg_return"
    )


def top_bottom_movers(
    spark: SparkSession, data_dir: str, per_side: int = 3
) -> DataFrame:
    """Return the top and bottom ``per_side`` tickers by mean daily return."""
    return reports.top_and_bottom_movers(
        reports.movers(compute_stored_metrics(spark, data_dir)), per_side
    )


def watchlist_movers(
    spark: SparkSession, data_dir: str, per_side: int = 3
) -> DataFrame:
    """Return each watchlist's top and bottom ``per_side`` tickers by mean daily return."""
    all_movers = reports.movers(compute_stored_metrics(spark, data_dir))
    watchlists = read_input(spark, data_dir, "watchlists")
    return reports.top_and_bottom_movers_per_watchlist(all_movers, watchlists, per_side)


def recent_performance(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    days: int = reports.RECENT_DAYS,
) -> DataFrame:
    """Write the Gold table and query the last ``days`` calendar days, in ticker and date order."""
    table = f"{warehouse.create_scratch_database(spark)}.gold_metrics"
    n_buckets = estimate_bucket_count(spark, stored_prices(spark, data_dir).count())
    warehouse.publish(
        spark,
        stage_layer(
            compute_stored_metrics(spark, data_dir), table, n_buckets=n_buckets
        ),
    )
    return with_global_position(read_recent(spark, table, as_of, days), *BAR_KEY)


def recent_trading_days(
    spark: SparkSession, data_dir: str, n_rows: int = reports.RECENT_DAYS
) -> DataFrame:
    """Return the latest ``n_rows`` Gold rows per ticker, regardless of the date range they span."""
    latest_metrics = compute_latest_metrics(
        stored_prices(spark, data_dir), n_rows=n_rows
    )
    return reports.get_latest_rows(latest_metrics, n_rows)


def return_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles of each ticker's daily returns."""
    return reports.return_distribution(compute_stored_metrics(spark, data_dir))


def ticker_preview(spark: SparkSession, data_dir: str, n_rows: int = 5) -> DataFrame:
    """Return the first ``n_rows`` Gold rows per watchlist ticker to show the metric warm-up."""
    watchlist_members = members(read_input(spark, data_dir, "watchlists"))
    watchlist_prices = filter_by_tickers(
        stored_prices(spark, data_dir), watchlist_members
    )
    # Metrics use only trailing windows, so later rows can be filtered out before the shuffle.
    return reports.get_earliest_rows(
        to_gold(reports.get_earliest_rows(watchlist_prices, n_rows)), n_rows
    )
