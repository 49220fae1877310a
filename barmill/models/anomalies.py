"""Anomaly detection for bars that pass rule-based validation.

Each bar's anomaly features are computed relative to its own ticker's history. A baseline for each
feature is then fitted on all bars, using quantiles for robustness to outliers. A bar's score is
the largest scaled deviation of any feature above its baseline.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barmill.operators.metrics import series_window, expanding_window
from barmill.runtime import checkpoint
from barmill.schemas import BAR_KEY

ANOMALY_FEATURES = (
    "price_spike",
    "outside_range",
    "wide_range",
    "stuck_quote",
    "odd_volume",
)
ANOMALY_THRESHOLD = 6.0
# Lower bound on the baseline spread, for features that are zero on nearly all bars.
MIN_SPREAD = 0.05
# Lower bound on a ticker's typical daily move and range, on a log scale.
MIN_BASELINE = 0.002


@dataclass(frozen=True)
class AnomalyBaseline:
    """Each feature's median and spread (95th percentile minus median) over all bars."""

    norms: Mapping[str, tuple[float, float]]

    @classmethod
    def fit(cls, features_df: DataFrame) -> Self:
        quantile_exprs = (
            F.percentile_approx(name, [0.5, 0.95], 2000) for name in ANOMALY_FEATURES
        )
        quantiles_df = features_df.agg(*quantile_exprs)
        baselines = {}
        for name, quantiles in zip(ANOMALY_FEATURES, quantiles_df.first()):
            median, p95 = quantiles or (0.0, 0.0)
            baselines[name] = (median, max(p95 - median, MIN_SPREAD))
        return cls(baselines)

    def score(self, features_df: DataFrame) -> DataFrame:
        """Return each bar's ``score``, top-scoring feature as ``reason``, and ``is_suspicious``."""
        feature_scores = (
            F.struct(
                ((F.col(name) - median) / spread).alias("score"),
                F.lit(name).alias("reason"),
            )
            for name, (median, spread) in self.norms.items()
        )
        return features_df.withColumn("worst", F.greatest(*feature_scores)).select(
            *BAR_KEY,
            "close",
            "volume",
            "worst.*",
            (F.col("worst.score") > ANOMALY_THRESHOLD).alias("is_suspicious"),
        )


def score_anomalies(prices: DataFrame) -> DataFrame:
    """Fit an anomaly baseline on a Silver table and score each of its bars."""
    features_df = checkpoint(compute_anomaly_features(prices))
    return AnomalyBaseline.fit(features_df).score(features_df)


def compute_anomaly_features(prices: DataFrame) -> DataFrame:
    """Return one row per bar with its ``ANOMALY_FEATURES``, all non-negative."""
    window = series_window()
    ticker_window = Window.partitionBy("ticker")
    close = F.col("close")
    bar_metrics = {
        "move": F.abs(F.log(close / F.lag(close).over(window))),
        "local_level": _centered_rolling_median(),
        "range": F.log(F.col("high") / F.col("low")),
        # asinh behaves like a logarithm but is also defined for zero and negative volume.
        "activity": F.asinh("volume"),
    }
    is_flat = F.col("move") == 0
    ticker_stats = {
        "usual_move": F.percentile_approx(F.when(~is_flat, F.col("move")), 0.5).over(
            ticker_window
        ),
        "usual_range": F.percentile_approx("range", 0.5).over(ticker_window),
        "usual_activity": F.percentile_approx("activity", 0.5).over(ticker_window),
        "run": F.count_if(~is_flat).over(expanding_window(window)),
    }
    baseline_move = F.greatest("usual_move", F.lit(MIN_BASELINE))
    out_of_range_ratio = F.greatest(
        F.greatest("open", close) / F.col("high"),
        F.col("low") / F.least("open", close),
        F.lit(1.0),
    )
    feature_exprs = {
        "price_spike": F.abs(F.log(close / F.col("local_level"))) / baseline_move,
        "outside_range": F.log(out_of_range_ratio) / baseline_move,
        "wide_range": F.col("range") / F.greatest("usual_range", baseline_move),
        # Scaled so that, at MIN_SPREAD, a close is flagged after a week without change.
        "stuck_quote": F.log(F.count("*").over(Window.partitionBy("ticker", "run")))
        / 5,
        "odd_volume": F.abs(F.col("activity") - F.col("usual_activity")),
    }
    features_df = (
        prices.withColumns(bar_metrics)
        .withColumns(ticker_stats)
        .withColumns(feature_exprs)
    )
    return features_df.select(*BAR_KEY, "close", "volume", *ANOMALY_FEATURES)


def _centered_rolling_median() -> Column:
    """Return the median close over a centered five-row window, mirrored at the series boundaries.

    The median is robust to a single bad bar, so that bar is flagged while its neighbours are not.
    """
    shifted = {
        offset: F.lag("close", offset).over(series_window())
        for offset in (-2, -1, 1, 2)
    }
    neighbours = (
        F.coalesce(shifted[offset], shifted[-offset], "close") for offset in shifted
    )
    return F.sort_array(F.array("close", *neighbours))[2]
