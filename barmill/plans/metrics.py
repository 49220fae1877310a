"""Queries for the Gold table and its individual metrics. Spark prunes unused window expressions."""

from pyspark.sql import DataFrame, SparkSession

from barmill.operators import metrics
from barmill.plans.inputs import compute_stored_metrics
from barmill.schemas import BAR_KEY


def gold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily return, moving averages, volatility and average volume for every stored bar."""
    return compute_stored_metrics(spark, data_dir)


def daily_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percent change in close from each ticker's previous row."""
    return compute_stored_metrics(spark, data_dir).select(*BAR_KEY, "daily_return_pct")


def moving_average_7(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 7-row moving average of close per ticker."""
    return compute_stored_metrics(spark, data_dir).select(*BAR_KEY, "ma_7")


def moving_average_30(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 30-row moving average of close per ticker."""
    return compute_stored_metrics(spark, data_dir).select(*BAR_KEY, "ma_30")


def volatility_30(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 30-row rolling sample standard deviation of returns per ticker."""
    return compute_stored_metrics(spark, data_dir).select(*BAR_KEY, "volatility_30")


def volume_average_30(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 30-row moving average of volume per ticker."""
    return compute_stored_metrics(spark, data_dir).select(*BAR_KEY, "volume_avg_30")


def trend_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the trend as bullish or bearish for each ticker and date."""
    return compute_stored_metrics(spark, data_dir).select(
        *BAR_KEY, metrics.trend_signal().alias("trend")
    )
