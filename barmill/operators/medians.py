"""Compute exact medians for groups that are too large for a single task.

Spark's ``median`` collects all of a group's distinct values in one task. This module instead builds
a histogram, which is partially aggregated before the shuffle, to locate the bin containing the
median. That bin is subdivided until it is small enough to sort.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barmill.operators.joins import broadcast_if_small
from barmill.runtime import checkpoint

BINS = 512
MAX_SORTED_VALUES = 100_000


def exact_median(
    df: DataFrame,
    by: Sequence[str],
    value_column: str,
    max_sorted: int = MAX_SORTED_VALUES,
) -> DataFrame:
    """Return the ``median`` of each group's non-null values, omitting groups that have none.

    Group keys must not be null. ``df`` is scanned twice, plus once for each additional factor of
    ``BINS`` in the size of the largest group, so cache it if it is expensive to compute.
    """
    value = F.col("_value")
    values = df.select(*by, F.col(value_column).alias("_value")).filter(
        value.isNotNull()
    )

    # Logarithmic bins cover every double without an extra scan to find the value range.
    log_bin = F.signum(value) * F.ceil(F.log1p(F.abs(value)) * BINS)
    histogram = _histogram(values, by, log_bin).withColumns(
        {"_total": F.sum("_size").over(Window.partitionBy(*by)), "_below": F.lit(0)}
    )
    medians = []
    while True:
        median_bins = checkpoint(_find_median_bins(histogram, by))
        medians.append(median_bins.filter(F.isnotnull("median")).select(*by, "median"))
        unresolved = median_bins.filter(F.isnull("median"))
        candidates = values.join(broadcast_if_small(unresolved), list(by)).filter(
            value.between(F.col("_low"), F.col("_high"))
        )
        if unresolved.filter(F.col("_size") > max_sorted).isEmpty():
            return reduce(
                DataFrame.unionByName, medians, _median_within_bin(candidates, by)
            )
        linear_bin = F.floor(
            (value - F.col("_low")) / (F.col("_high") - F.col("_low")) * BINS
        )
        histogram = _histogram(candidates, [*by, "_total", "_below"], linear_bin)


def _histogram(values: DataFrame, by: Sequence[str], bin_number: Column) -> DataFrame:
    return values.groupBy(*by, bin_number.alias("_bin")).agg(
        F.count("*").alias("_size"),
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
    )


def _median_ranks() -> tuple[Column, Column]:
    """Return the zero-based ranks of the two middle values (equal for odd-sized groups)."""
    return F.shiftright(F.col("_total") - 1, 1), F.shiftright("_total", 1)


def _find_median_bins(histogram: DataFrame, by: Sequence[str]) -> DataFrame:
    """Find each group's median bin, and set ``median`` if the bin bounds determine it."""
    lower_rank, upper_rank = _median_ranks()
    cumulative_count = F.sum("_size").over(Window.partitionBy(*by).orderBy("_bin"))
    # The bounds determine the median if it straddles two bins or its bin has one distinct value.
    is_resolved = (F.count("*") == 2) | (F.min("_low") == F.max("_high"))
    return (
        histogram.withColumn(
            "_below", F.col("_below") + cumulative_count - F.col("_size")
        )
        .filter(
            (F.col("_below") <= upper_rank)
            & (lower_rank < F.col("_below") + F.col("_size"))
        )
        .groupBy(*by, "_total")
        .agg(
            F.when(is_resolved, (F.min("_high") + F.max("_low")) / 2).alias("median"),
            F.min("_below").alias("_below"),
            F.sum("_size").alias("_size"),
            F.min("_low").alias("_low"),
            F.max("_high").alias("_high"),
        )
    )


def _median_within_bin(candidates: DataFrame, by: Sequence[str]) -> DataFrame:
    offsets = ((rank - F.col("_below")).cast("int") for rank in _median_ranks())
    lower, upper = (F.get("_sorted", offset) for offset in offsets)
    return (
        candidates.groupBy(*by, "_total", "_below")
        .agg(F.sort_array(F.collect_list("_value")).alias("_sorted"))
        .select(*by, ((lower + upper) / 2).alias("median"))
    )
