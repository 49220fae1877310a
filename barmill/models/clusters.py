"""Cluster tickers by return, risk and liquidity."""

import logging

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barmill.models.features import with_feature_vector
from barmill.operators.metrics import with_returns
from barmill.operators.ranking import with_rank
from barmill.runtime import checkpoint

log = logging.getLogger(__name__)

FEATURES = ("return_level", "risk_level", "volume_level")
MIN_RETURNS = 30
# K-means can converge to a poor local optimum or leave a cluster empty, so it restarts until it
# explains this fraction of the variance. Four clusters can explain half even on uniform data.
TARGET_EXPLAINED_VARIANCE = 0.48
MAX_INITIALIZATIONS = 8


def cluster_by_risk(prices: DataFrame, n_clusters: int = 4) -> DataFrame:
    """Return each ticker's three percentile ranks and its zero-based ``cluster``."""
    features_df = with_feature_vector(
        checkpoint(compute_percentile_ranks(prices)), FEATURES
    )
    n_clusters = features_df.select(*FEATURES).distinct().limit(n_clusters).count()
    if n_clusters < 2:
        return features_df.select("ticker", *FEATURES, F.lit(0).alias("cluster"))
    return (
        _fit(features_df, n_clusters)
        .transform(features_df)
        .select("ticker", *FEATURES, "cluster")
    )


def compute_percentile_ranks(prices: DataFrame) -> DataFrame:
    """Compute each ticker's percentile rank for mean return, volatility and mean volume.

    A rank is the fraction of tickers at or below the value. Ranking puts all three features on the
    same scale and prevents a misquoted bar from creating an outlier cluster.
    """
    ticker_stats = checkpoint(
        with_returns(prices)
        .groupBy("ticker")
        .agg(
            F.count("return_pct").alias("n_returns"),
            F.avg("return_pct").alias("return_level"),
            F.stddev_samp("return_pct").alias("risk_level"),
            F.avg("volume").alias("volume_level"),
        )
        .filter(F.col("n_returns") >= MIN_RETURNS)
        .unpivot("ticker", list(FEATURES), "measure", "value")
    )
    ranked = with_rank(
        ticker_stats, "value", rank="rank", share="level", by=["measure"]
    )
    return ranked.groupBy("ticker").agg(
        *(
            F.max(F.when(F.col("measure") == name, F.col("level"))).alias(name)
            for name in FEATURES
        )
    )


def _fit(features_df: DataFrame, n_clusters: int) -> KMeansModel:
    total_sum_of_squares = features_df.agg(
        F.count("*") * sum(F.var_pop(name) for name in FEATURES)
    ).first()[0]
    candidates = []
    for seed in range(MAX_INITIALIZATIONS):
        model = KMeans(
            k=n_clusters, seed=seed, maxIter=100, tol=2e-3, predictionCol="cluster"
        ).fit(features_df)
        n_empty = n_clusters - sum(size > 0 for size in model.summary.clusterSizes)
        unexplained_variance = model.summary.trainingCost / total_sum_of_squares
        candidates.append((n_empty, unexplained_variance, seed, model))
        if n_empty == 0 and unexplained_variance <= 1 - TARGET_EXPLAINED_VARIANCE:
            break
    n_empty, unexplained_variance, _, model = min(candidates)
    if n_empty:
        raise ArithmeticError(
            f"each of {MAX_INITIALIZATIONS} starts left a cluster empty"
        )
    if unexplained_variance > 1 - TARGET_EXPLAINED_VARIANCE:
        log.warning(
            "the best clusters explain only %.0f%% of the spread",
            100 - 100 * unexplained_variance,
        )
    return model
