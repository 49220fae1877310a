"""Pairwise correlations and correlation groups for tickers that share a watchlist.

Large watchlists are split into chunks, and each pair of chunks forms a tile that one task
correlates with matrix products. Tile size is bounded, so a large watchlist is distributed across
the cluster, and a series is shuffled once per tile rather than once per pair. Small watchlists
often share pairs, so their pairs are deduplicated and computed in vectorized batches.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barmill.operators.components import connected_components
from barmill.operators.joins import fan_out_join, salted_join
from barmill.operators.market import MIN_COMMON_DAYS
from barmill.operators.return_vectors import SeriesBatch, pack_returns
from barmill.runtime import checkpoint, pickle_modules_by_value
from barmill.sources.watchlists import distinct_tickers

pickle_modules_by_value(__name__)

LINK_CORRELATION_THRESHOLD = 0.7
TICKERS_PER_CHUNK = 128
SMALL_WATCHLIST_SIZE = 6
# A variance this small relative to its sum of squares indicates catastrophic cancellation.
_CANCELLATION_TOLERANCE = 1e-6
_FIT_SCHEMA = "n_days BIGINT, correlation DOUBLE"
_PAIR_SCHEMA = f"one STRING, other STRING, {_FIT_SCHEMA}"


def watchlist_correlations(
    watchlists: DataFrame,
    prices: DataFrame,
    *,
    min_days: int = MIN_COMMON_DAYS,
    min_correlation: float | None = None,
    chunk_size: int = TICKERS_PER_CHUNK,
) -> DataFrame:
    """Compute the Pearson correlation of daily returns for ticker pairs that share a watchlist.

    Only days common to both tickers are used, and the correlation is null if either ticker's
    returns are constant on those days. Pairs below ``min_correlation`` are filtered out within
    their tile, before the next shuffle.
    """
    packed_returns = checkpoint(pack_returns(prices, min_days))
    members = watchlists.select("watchlist_id", distinct_tickers().alias("members"))
    is_small = F.size("members") <= SMALL_WATCHLIST_SIZE
    direct_pairs = _correlate_by_pairs(members.filter(is_small), packed_returns).filter(
        F.col("n_days") >= min_days
    )
    if min_correlation is not None:
        direct_pairs = direct_pairs.filter(F.col("correlation") >= min_correlation)
    tiled_pairs = _correlate_by_tiles(
        members.filter(~is_small), packed_returns, min_days, min_correlation, chunk_size
    )
    return (
        direct_pairs.unionByName(tiled_pairs.withColumn("n_lists", F.lit(1)))
        .groupBy(
            F.least("one", "other").alias("ticker_a"),
            F.greatest("one", "other").alias("ticker_b"),
        )
        .agg(
            F.sum("n_lists").alias("n_lists"),
            F.max("n_days").alias("n_days"),
            F.max("correlation").alias("correlation"),
        )
    )


def correlation_groups(
    watchlists: DataFrame,
    prices: DataFrame,
    min_correlation: float = LINK_CORRELATION_THRESHOLD,
) -> DataFrame:
    """Group tickers into connected components of strongly correlated pairs across all watchlists.

    ``group_id`` is the smallest ticker in the group. An isolated ticker forms its own group.
    """
    pairs = watchlist_correlations(watchlists, prices, min_correlation=min_correlation)
    edges = checkpoint(pairs.select("ticker_a", "ticker_b"))
    degrees = (
        edges.select(F.explode(F.array("ticker_a", "ticker_b")).alias("ticker"))
        .groupBy("ticker")
        .agg(F.count("*").alias("n_links"))
    )
    components = connected_components(edges).toDF("ticker", "group_id")
    sizes = components.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return (
        prices.select("ticker")
        .distinct()
        .join(
            salted_join(components, sizes, ["group_id"], spread_by=["ticker"]),
            "ticker",
            "left",
        )
        .join(degrees, "ticker", "left")
        .select(
            "ticker",
            F.coalesce("group_id", "ticker").alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            F.zeroifnull("n_links").alias("n_links"),
        )
    )


def _join_series(
    df: DataFrame, packed_returns: DataFrame, join_key: str, spread_by: str
) -> DataFrame:
    return fan_out_join(df, packed_returns, [join_key], spread_by=[spread_by])


def _correlate_by_pairs(watchlists: DataFrame, packed_returns: DataFrame) -> DataFrame:
    @F.arrow_udf(_FIT_SCHEMA)
    def correlate(left: pa.Array, right: pa.Array) -> pa.Array:
        n_days, correlation = SeriesBatch.of(left).correlations(SeriesBatch.of(right))
        columns = [pa.array(n_days), pa.array(correlation, mask=np.isnan(correlation))]
        return pa.StructArray.from_arrays(columns, ["n_days", "correlation"])

    pairs = (
        watchlists.withColumn("one", F.explode("members"))
        .withColumn("other", F.explode("members"))
        .filter(F.col("one") < F.col("other"))
        .groupBy("one", "other")
        .agg(F.count("*").alias("n_lists"))
    )
    for side, opposite in (("one", "other"), ("other", "one")):
        pairs = _join_series(
            pairs, packed_returns.toDF(side, f"{side}_series"), side, spread_by=opposite
        )
    # Mark the UDF nondeterministic so that downstream filters do not re-evaluate it.
    stats = correlate.asNondeterministic()("one_series", "other_series")
    return pairs.withColumn("fit", stats).select("one", "other", "n_lists", "fit.*")


def _correlate_by_tiles(
    watchlists: DataFrame,
    packed_returns: DataFrame,
    min_days: int,
    min_correlation: float | None,
    chunk_size: int,
) -> DataFrame:
    members = watchlists.select(
        "watchlist_id",
        F.floor((F.size("members") - 1) / chunk_size).alias("last_chunk"),
        F.posexplode("members").alias("place", "ticker"),
    )
    chunk = F.floor(F.col("place") / chunk_size)
    tiles = (
        _join_series(members, packed_returns, "ticker", spread_by="watchlist_id")
        .withColumn("partner", F.explode(F.sequence(F.lit(0), "last_chunk")))
        .select(
            "watchlist_id",
            F.least(chunk, "partner").alias("row_chunk"),
            F.greatest(chunk, "partner").alias("column_chunk"),
            (chunk <= F.col("partner")).alias("is_row"),
            (chunk >= F.col("partner")).alias("is_column"),
            "ticker",
            "series",
        )
    )

    def correlate(tile: pa.Table) -> pa.Table:
        return _correlate_tile(tile, min_days, min_correlation)

    by_tile = tiles.groupBy("watchlist_id", "row_chunk", "column_chunk")
    return by_tile.applyInArrow(correlate, _PAIR_SCHEMA)


def _correlate_tile(
    tile: pa.Table, min_days: int, min_correlation: float | None
) -> pa.Table:
    batch = SeriesBatch.of(tile["series"].combine_chunks())
    returns = batch.matrix(batch.calendar(), absent=np.nan)
    is_row = tile["is_row"].to_numpy()
    is_column = tile["is_column"].to_numpy()

    # Entry (i, j) of each product sums over only the days common to series i and j.
    present = (~np.isnan(returns)).astype(float)
    centered = np.nan_to_num(returns - np.nanmean(returns, axis=1, keepdims=True))
    counts = present @ present.T
    sums = centered @ present.T
    sum_squares = centered**2 @ present.T
    cross_products = centered @ centered.T

    in_tile = np.outer(is_row, is_column)
    left, right = np.nonzero(np.triu(in_tile | in_tile.T, k=1) & (counts >= min_days))
    n_days = counts[left, right]
    sum_sq_dev_left = sum_squares[left, right] - sums[left, right] ** 2 / n_days
    sum_sq_dev_right = sum_squares[right, left] - sums[right, left] ** 2 / n_days
    comoment = (
        cross_products[left, right] - sums[left, right] * sums[right, left] / n_days
    )
    with np.errstate(divide="ignore", invalid="ignore"):
        correlation = np.clip(
            comoment / np.sqrt(sum_sq_dev_left * sum_sq_dev_right), -1.0, 1.0
        )
    is_inexact = (
        sum_sq_dev_left <= _CANCELLATION_TOLERANCE * sum_squares[left, right]
    ) | (sum_sq_dev_right <= _CANCELLATION_TOLERANCE * sum_squares[right, left])
    for pair in np.flatnonzero(is_inexact):
        correlation[pair] = _pearson(returns[left[pair]], returns[right[pair]])

    pairs = pa.table(
        {
            "one": tile["ticker"].take(left),
            "other": tile["ticker"].take(right),
            "n_days": n_days.astype(np.int64),
            "correlation": pa.array(correlation, mask=np.isnan(correlation)),
        }
    )
    return (
        pairs
        if min_correlation is None
        else pairs.filter(correlation >= min_correlation)
    )


def _pearson(left: np.ndarray, right: np.ndarray) -> float:
    common = ~(np.isnan(left) | np.isnan(right))
    if np.ptp(left[common]) == 0 or np.ptp(right[common]) == 0:
        return np.nan
    return np.corrcoef(left[common], right[common])[0, 1]
