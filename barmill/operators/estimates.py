"""Table-wide statistics from sketches and partial aggregates merged before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barmill.operators.cleaning import filter_keyed_lines
from barmill.operators.metrics import daily_returns, expanding_window
from barmill.runtime import checkpoint

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
RANK_ERROR = 0.0005
# 2 ** 15 registers give a standard error of about 0.6 percent.
HLL_REGISTER_BITS = 15


def estimate_return_quantiles(
    prices: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    rank_error: float = RANK_ERROR,
) -> DataFrame:
    """Estimate daily return quantiles across all tickers, per month and overall (month ``all``).

    An estimate's rank is off by at most ``rank_error`` times the group size.
    """
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates = F.percentile_approx("return_pct", probabilities, round(1 / rank_error))
    month = F.coalesce(
        F.substring(F.col("first_day").cast("string"), 1, 7), F.lit("all")
    )
    return (
        daily_returns(prices)
        .withColumn("first_day", F.trunc("date", "month"))
        .rollup("first_day")
        .agg(F.count("*").alias("n_returns"), estimates.alias("estimate"))
        .withColumn("percent", F.lit(list(percentiles)))
        .select(
            month.alias("month"),
            "n_returns",
            F.inline(F.arrays_zip("percent", "estimate")),
        )
        .select("month", "percent", "n_returns", "estimate")
    )


def estimate_archive_cardinality(lines: DataFrame) -> DataFrame:
    """Estimate distinct tickers and bars per snapshot, and the cumulative distinct bar count."""
    sketches = (
        filter_keyed_lines(lines)
        .groupBy("blob_name")
        .agg(
            F.count("*").alias("n_lines"),
            # Hash first, because HLL sketches ignore empty strings and accept only one column.
            F.hll_sketch_agg(F.xxhash64("ticker"), HLL_REGISTER_BITS).alias("tickers"),
            F.hll_sketch_agg(F.xxhash64("ticker", "date"), HLL_REGISTER_BITS).alias(
                "bars"
            ),
        )
    )
    # An unpartitioned window is safe here: there is only one sketch per run.
    cumulative_bars = F.hll_union_agg("bars").over(
        expanding_window(Window.orderBy("blob_name"))
    )
    return sketches.select(
        "blob_name",
        "n_lines",
        F.hll_sketch_estimate("tickers").alias("est_tickers"),
        F.hll_sketch_estimate("bars").alias("est_bars"),
        F.hll_sketch_estimate(cumulative_bars).alias("est_bars_so_far"),
    )


def find_heavy_hitter_tickers(lines: DataFrame, min_percent: float = 1) -> DataFrame:
    """Return tickers that account for at least ``min_percent`` of lines with a non-null ticker.

    Files are clustered by ticker, so partial aggregation reduces the data by orders of magnitude
    before the shuffle. Exact counts therefore cost no more than a sketch would.
    """
    counts = checkpoint(
        lines.filter(F.isnotnull("ticker"))
        .groupBy("ticker")
        .agg(F.count("*").alias("est_lines"))
    )
    total = counts.agg(F.sum("est_lines")).scalar()
    return counts.withColumn("total_lines", total).filter(
        F.col("est_lines") * 100 >= F.col("total_lines") * min_percent
    )
