"""Exact row numbers and ranks for groups that are too large for one task.

A window over all tickers would sort them in a single task. Instead, rows are range-partitioned,
numbered within each range, and offset by the total row count of the preceding ranges.
"""

import json
import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barmill.operators.joins import broadcast_if_small, lookup_join
from barmill.runtime import cached, checkpoint, get_shuffle_partitions

RANGES_PER_PARTITION = 2


def with_global_position(df: DataFrame, *sort_cols: Column | str) -> DataFrame:
    """Add ``position``, a 1-based global row number in the given sort order."""
    # A sort reads its input twice, to sample and to shuffle. The checkpoint pins the sampled range
    # boundaries, so the counts below stay consistent with the rows even if an executor is lost.
    with cached(df):
        sorted_df = checkpoint(
            df.orderBy(*sort_cols).withColumns(
                {
                    "_range": F.spark_partition_id(),
                    "_slot": F.monotonically_increasing_id(),
                }
            )
        )
    # IDs are consecutive within a partition, so one offset per partition maps them to positions.
    partition_stats = (
        sorted_df.groupBy("_range").agg(F.count("*"), F.max("_slot")).collect()
    )
    offsets = [0] * (max((row[0] for row in partition_stats), default=0) + 1)
    last_position = 0
    for partition_id, row_count, max_id in sorted(partition_stats):
        last_position += row_count
        offsets[partition_id] = last_position - max_id
    # Encode the offsets as JSON so the plan holds one literal regardless of the partition count.
    offset = F.get(F.from_json(F.lit(json.dumps(offsets)), "array<bigint>"), "_range")
    return sorted_df.select(*df.columns, (F.col("_slot") + offset).alias("position"))


def with_position_from_offsets(
    df: DataFrame, group_cols: Sequence[str], id_col: str
) -> DataFrame:
    """Add ``position`` for groups of rows with consecutive ``id_col`` values.

    Unlike :func:`with_global_position`, this sorts only one row per group, where a group is the
    size of a file split. ``df`` is read twice, and the job fails if a row has moved outside its
    group's ID range between the reads.
    """
    min_id, max_id = F.col("_first"), F.col("_last")
    running_count = F.sum(max_id - min_id + 1).over(Window.orderBy(*group_cols))
    bounds = df.groupBy(*group_cols).agg(
        F.min(id_col).alias("_first"), F.max(id_col).alias("_last")
    )
    offsets = bounds.withColumn("_shift", running_count - max_id)
    position = F.when(
        F.col(id_col).between(min_id, max_id), F.col(id_col) + F.col("_shift")
    ).otherwise(F.raise_error(F.lit("the rows changed while they were numbered")))
    joined = lookup_join(df, offsets, group_cols, spread_by=[id_col], how="left")
    return joined.select(*df.columns, position.alias("position"))


def with_rank(
    df: DataFrame,
    value_col: str,
    *,
    rank: str,
    share: str,
    by: Sequence[str] = (),
    spread_by: str = "ticker",
) -> DataFrame:
    """Rank rows within each group by a non-null numeric column, in descending order.

    ``rank`` is 1 plus the number of rows in the group with a greater value. ``share`` is the
    cumulative distribution: the fraction of the group whose value is at most the row's own.
    ``df`` is read three times, so checkpoint it first if it is expensive to compute.
    """
    n_ranges = RANGES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    bucketed = _with_range_bucket(df, value_col, n_ranges)

    group_window = Window.partitionBy(*by)
    running_count = F.sum("count").over(group_window.orderBy(F.desc("_range")))
    offsets = (
        bucketed.groupBy(*by, "_range")
        .count()
        .select(
            *by,
            "_range",
            (running_count - F.col("count")).alias("_above"),
            F.sum("count").over(group_window).alias("_total"),
        )
    )

    # Rows in a single-value bucket all tie for first, so they can be salted across many tasks.
    is_single_value = F.col("_range") % 2 == 1
    salt = F.when(
        is_single_value, F.pmod(F.xxhash64(spread_by), F.lit(n_ranges))
    ).otherwise(0)
    bucket_window = Window.partitionBy(*by, "_range", salt).orderBy(F.desc(value_col))
    n_greater = F.col("_above") + F.col("_rank") - 1
    return (
        bucketed.withColumn("_rank", F.rank().over(bucket_window))
        .join(broadcast_if_small(offsets), [*by, "_range"])
        .select(
            *df.columns,
            (n_greater + 1).alias(rank),
            ((F.col("_total") - n_greater) / F.col("_total")).alias(share),
        )
    )


def _with_range_bucket(df: DataFrame, value_col: str, n_ranges: int) -> DataFrame:
    """Add ``_range``, a bucket index that increases with ``value_col``.

    Each approximate quantile gets its own odd-numbered bucket, which isolates every value frequent
    enough to cause skew. The even-numbered buckets between them are roughly equal in size.
    """
    probabilities = [i / n_ranges for i in range(1, n_ranges)]
    quantiles = df.approxQuantile(
        value_col, probabilities, relativeError=0.25 / n_ranges
    )
    splits = [-math.inf]
    for quantile in sorted({0.0, *filter(math.isfinite, quantiles)}):
        if quantile > splits[-1]:
            splits += [quantile, math.nextafter(quantile, math.inf)]
    bucketizer = Bucketizer(
        splits=[*splits, math.inf], inputCol="_value", outputCol="_range"
    )
    # Add zero to normalize -0.0 to 0.0, since Bucketizer treats them as different values.
    bucketed = bucketizer.transform(df.withColumn("_value", F.col(value_col) + 0.0))
    return bucketed.select(*df.columns, F.col("_range").cast("int").alias("_range"))
