"""Time series analysis of each ticker's stored price history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barmill.operators import clipping, exponential, extremes, periods, quality, series
from barmill.operators.reports import is_recent
from barmill.plans.inputs import AS_OF, compute_stored_metrics, stored_prices


def series_gaps(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Find date gaps and series that end early, which row-based window frames silently ignore."""
    return quality.series_gaps(stored_prices(spark, data_dir), as_of)


def stale_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of unchanged closing prices, which understate returns and volatility."""
    return quality.stale_price_runs(stored_prices(spark, data_dir))


def calendar_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each ticker to a daily calendar to align series from different exchanges."""
    return series.calendar_fill(stored_prices(spark, data_dir))


def trend_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each ticker's history into runs of consecutive bullish or bearish rows."""
    return series.trend_spells(compute_stored_metrics(spark, data_dir))


def unusual_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days whose return or volume is an outlier relative to the ticker's recent history."""
    return series.unusual_moves(stored_prices(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's maximum drawdown and recovery date."""
    return extremes.max_drawdown(stored_prices(spark, data_dir))


def year_range_breakouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a ticker closed at a new 52-week high or low."""
    return extremes.find_range_breakouts(stored_prices(spark, data_dir))


def price_trend_fit(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Fit a linear trend to each ticker's last 30 calendar days and report its R-squared."""
    return series.fit_trend_lines(
        stored_prices(spark, data_dir).filter(is_recent(as_of)), as_of
    )


def period_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily bars to weekly and monthly bars with their returns."""
    return periods.period_bars(stored_prices(spark, data_dir))


def trailing_returns(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute each ticker's trailing return over one day, five days, one month and one year."""
    return periods.trailing_returns(stored_prices(spark, data_dir), as_of)


def corporate_action_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize dividends, splits and dividend yield per ticker and year."""
    return periods.summarize_corporate_actions(stored_prices(spark, data_dir))


def ema_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponentially weighted averages and volatility, which lag less than Gold metrics."""
    return exponential.exponential_metrics(stored_prices(spark, data_dir))


def clipped_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's mean return and volatility, removing outliers until convergence."""
    return clipping.clipped_volatility(stored_prices(spark, data_dir))
