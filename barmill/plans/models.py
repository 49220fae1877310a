"""Machine learning models trained on the stored prices."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barmill.models.anomalies import score_anomalies
from barmill.models.clusters import cluster_by_risk
from barmill.models.direction import backtest_direction
from barmill.models.volatility import backtest_volatility
from barmill.plans.inputs import TRAINING_CUTOFF, stored_prices


def next_day_direction(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability that a ticker's next close is higher, for each holdout date."""
    return backtest_direction(stored_prices(spark, data_dir), cutoff).predictions


def volatility_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Forecast volatility over the next ten rows, for each holdout date."""
    return backtest_volatility(stored_prices(spark, data_dir), cutoff).predictions


def ticker_risk_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tickers into four clusters by return, risk and liquidity."""
    return cluster_by_risk(stored_prices(spark, data_dir))


def bar_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored bar's anomaly score and reason, such as wrong units or a stale quote."""
    return score_anomalies(stored_prices(spark, data_dir))
