"""Analysis across tickers and watchlists."""

from pyspark.sql import DataFrame, SparkSession

from barmill.operators import correlation, estimates, factor, market, similarity
from barmill.plans.inputs import MARKET_INDEX, compute_stored_metrics, stored_prices
from barmill.sources.datasets import read_input


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily advancing, declining and bullish ticker counts and the advance-decline line."""
    return market.market_breadth(compute_stored_metrics(spark, data_dir))


def signal_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare forward returns after bullish and bearish signals."""
    return market.signal_forward_returns(compute_stored_metrics(spark, data_dir))


def volatility_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's daily volatility rank and rank change."""
    return market.rank_by_volatility(compute_stored_metrics(spark, data_dir))


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles and tail statistics of all daily returns, per month and overall."""
    return estimates.estimate_return_quantiles(stored_prices(spark, data_dir))


def index_beta(
    spark: SparkSession, data_dir: str, index: str = MARKET_INDEX
) -> DataFrame:
    """Compute each ticker's beta, alpha and correlation against the market index."""
    return market.index_beta(stored_prices(spark, data_dir), index)


def watchlist_performance(
    spark: SparkSession, data_dir: str, index: str = MARKET_INDEX
) -> DataFrame:
    """Compare each watchlist's equal-weighted daily performance with the market index."""
    watchlists = read_input(spark, data_dir, "watchlists")
    return market.watchlist_performance(
        watchlists, stored_prices(spark, data_dir), index
    )


def watchlist_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise return correlations within watchlists to identify concentration risk."""
    watchlists = read_input(spark, data_dir, "watchlists")
    return correlation.watchlist_correlations(
        watchlists, stored_prices(spark, data_dir)
    )


def correlation_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of tickers linked by strong correlations within watchlists."""
    watchlists = read_input(spark, data_dir, "watchlists")
    return correlation.correlation_groups(watchlists, stored_prices(spark, data_dir))


def market_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's exposure to the dominant common factor in returns."""
    return factor.market_factor(stored_prices(spark, data_dir))


def similar_ticker_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ticker pairs with highly similar returns across the whole universe."""
    return similarity.find_similar_tickers(stored_prices(spark, data_dir))
