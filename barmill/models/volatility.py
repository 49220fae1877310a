"""Forecast a ticker's volatility by regression on its price moves over several lookback windows.

The model is fitted on a log scale, so it covers both low- and high-volatility tickers and targets
the typical outcome rather than the mean, which price jumps would inflate.
"""

import logging
from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barmill.functions.numeric import clip, percent_change
from barmill.models.features import (
    Backtest,
    expanding_mean,
    linear_score,
    rolling_mean,
    with_feature_vector,
    with_move_sizes,
)
from barmill.operators.medians import exact_median
from barmill.operators.metrics import LONG_WINDOW_ROWS, series_window, with_metrics
from barmill.runtime import checkpoint
from barmill.schemas import BAR_KEY

log = logging.getLogger(__name__)

HORIZON = 10
FEATURES = ("last_week", "last_weeks", "lifetime", "daily_range")
# Offset in percent, added before the log transform to keep it finite for constant prices.
FLOOR = 0.05
# Training targets are clipped to within this distance of the recent level, on a log scale.
MAX_RESIDUAL = 1.0


def backtest_volatility(
    prices: DataFrame, cutoff: date, horizon: int = HORIZON
) -> Backtest:
    """Train on rows whose outcome was known before ``cutoff`` and forecast rows on or after it.

    Predictions include ``realized`` and ``forecast``. The metrics are the median absolute errors of
    the model and two baselines: the trailing 30-row volatility and the training median.
    """
    examples = checkpoint(_build_examples(prices, horizon))
    train_df = examples.filter(F.col("known_on") < F.lit(cutoff))
    training_median = _compute_medians(train_df.select("realized"))["realized"]
    forecast = F.col("volatility_30") if training_median is None else _fit(train_df)
    test_df = examples.filter(F.col("date") >= F.lit(cutoff)).withColumn(
        "forecast", forecast
    )

    forecast_exprs = {
        "model_error": F.col("forecast"),
        "trailing_volatility_error": F.col("volatility_30"),
        "training_median_error": F.lit(training_median).cast("double"),
    }
    errors = (
        F.abs(expr - F.col("realized")).alias(name)
        for name, expr in forecast_exprs.items()
    )
    metrics = _compute_medians(test_df.select(*errors))
    log.info("volatility model, from %s on: %s", cutoff, metrics)
    return Backtest(test_df.select(*BAR_KEY, "realized", "forecast"), metrics)


def _compute_medians(df: DataFrame) -> dict[str, float | None]:
    """Return the exact median of each column."""
    unpivoted_df = df.unpivot([], df.columns, "name", "value")
    return dict.fromkeys(df.columns) | dict(
        exact_median(unpivoted_df, ["name"], "value").collect()
    )


def _build_examples(prices: DataFrame, horizon: int) -> DataFrame:
    window = series_window()
    day_range = F.least(percent_change(F.col("high"), F.col("low")), "ordinary_limit")
    feature_exprs = {
        "last_week": rolling_mean("move", 5),
        "last_weeks": rolling_mean("move", LONG_WINDOW_ROWS),
        "lifetime": expanding_mean("move"),
        "daily_range": rolling_mean(F.when(F.col("n_returns") > 0, day_range), horizon),
    }
    target_exprs = {
        "realized": F.stddev_samp("return_pct").over(window.rowsBetween(1, horizon)),
        "known_on": F.lead("date", horizon).over(window),
    }
    return (
        with_move_sizes(with_metrics(prices))
        .withColumns(
            {
                **target_exprs,
                **{name: F.log(expr + FLOOR) for name, expr in feature_exprs.items()},
            }
        )
        .filter((F.col("n_returns") >= 2) & F.isnotnull("known_on"))
        .select(*BAR_KEY, *target_exprs, "volatility_30", *FEATURES)
    )


def _fit(train_df: DataFrame) -> Column:
    """Fit and return the forecast expression: the recent level adjusted by a predicted residual."""
    log_baseline = F.col("last_weeks")
    residual = clip(
        F.log(F.col("realized") + FLOOR) - log_baseline, -MAX_RESIDUAL, MAX_RESIDUAL
    )
    labelled = with_feature_vector(train_df, FEATURES).withColumn("label", residual)
    min_label, max_label = labelled.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        correction = F.lit(min_label)
    else:
        model = LinearRegression(solver="normal", regParam=1e-3).fit(labelled)
        correction = linear_score(model.intercept, model.coefficients, FEATURES)
    clipped_correction = clip(correction, -MAX_RESIDUAL, MAX_RESIDUAL)
    return F.greatest(F.exp(log_baseline + clipped_correction) - FLOOR, F.lit(0.0))
