"""Full refresh of the Silver and Gold tables."""

import logging
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import Self, TypeVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from barmill.jobs.progress import Milestone, ProgressHook, log_progress
from barmill.operators.cleaning import clean
from barmill.operators.metrics import to_gold
from barmill.operators.reports import recent_cutoff_date, filter_recent_days
from barmill.runtime import get_task_slots
from barmill.sources import warehouse
from barmill.sources.archive import get_latest_snapshot
from barmill.sources.partitions import month_partition
from barmill.sources.table_layout import TableLayout
from barmill.sources.warehouse import StagedTable

log = logging.getLogger(__name__)

Saved = TypeVar("Saved")

# In-memory size of a Silver row with a ticker of typical length.
_BYTES_PER_ROW = 96


class LoadError(RuntimeError):
    """Raised when written tables do not contain the expected rows."""


@dataclass(frozen=True)
class Layers:
    """The names of a Silver table and the Gold table derived from it."""

    silver: str = "silver_prices"
    gold: str = "gold_metrics"

    @classmethod
    def in_database(cls, database: str) -> Self:
        return cls(f"{database}.{cls.silver}", f"{database}.{cls.gold}")


def clean_and_report(
    lines: DataFrame, save: Callable[[DataFrame], Saved], **rules: bool
) -> Saved:
    """Clean one snapshot, ``save`` the result and log how many rows each step removed.

    Throughout this module, ``rules`` are the optional rules of
    :func:`barmill.operators.cleaning.clean`.
    """
    observation = Observation()
    saved = save(clean(lines, report=observation, **rules))
    log.info(
        "kept %(n_kept)d of %(n_lines)d lines; removed %(n_duplicate)d duplicates, %(n_missing)d "
        "with nulls, %(n_nonpositive)d with a bad price and %(n_inverted)d with high below low",
        observation.get,
    )
    return saved


def stage_layer(
    rows: DataFrame, table: str, by: Sequence[str] = (), n_buckets: int = 0
) -> StagedTable:
    """Stage Silver or Gold, partitioned by month and bucketed by series, one file per bucket."""
    return warehouse.stage(
        rows, table, [*by, "ticker"], [month_partition("date")], n_buckets
    )


def estimate_bucket_count(spark: SparkSession, n_rows: int) -> int:
    """Estimate the bucket count for up to ``n_rows``, to avoid caching a layer to measure it."""
    return warehouse.compute_bucket_count(spark, n_rows * _BYTES_PER_ROW)


def read_recent(
    spark: SparkSession, gold_table: str, as_of: date, days: int
) -> DataFrame:
    """Read the price metrics for the last ``days`` calendar days, pruning monthly partitions."""
    recent_months = warehouse.read(
        spark, gold_table, since=recent_cutoff_date(as_of, days)
    )
    return filter_recent_days(recent_months, as_of, days)


def stage_silver(
    lines: DataFrame, table: str, n_buckets: int = 0, **rules: bool
) -> StagedTable:
    """Clean one snapshot and stage it as the next version of a Silver table."""
    return clean_and_report(
        lines, partial(stage_layer, table=table, n_buckets=n_buckets), **rules
    )


def stage_gold(
    spark: SparkSession, silver: StagedTable, table: str, by: Sequence[str] = ()
) -> StagedTable:
    """Stage the next version of a Gold table from staged Silver, and reconcile the two.

    Both use the same bucketing, so Gold needs no shuffle if there is at least one bucket per core.
    On failure, both staged tables are discarded.
    """
    with ExitStack() as on_failure:
        on_failure.callback(warehouse.discard, spark, silver)
        metrics = to_gold(_read_by_series(spark, silver.name, by), by)
        gold = stage_layer(metrics, table, by, silver.layout.n_buckets)
        on_failure.callback(warehouse.discard, spark, gold)
        verify_layers(spark, Layers(silver.name, gold.name), by)
        on_failure.pop_all()
    return gold


def publish_layers(
    spark: SparkSession,
    silver: StagedTable,
    gold: StagedTable,
    on_progress: ProgressHook = log_progress,
) -> None:
    """Publish both staged tables. If the job is interrupted between them, rerun it to recover."""
    warehouse.publish(spark, silver)
    on_progress(Milestone.SILVER_PUBLISHED)
    warehouse.publish(spark, gold)
    on_progress(Milestone.GOLD_PUBLISHED)
    log.info("%s and %s now hold %d rows each", silver.target, gold.target, gold.n_rows)


def verify_layers(spark: SparkSession, layers: Layers, by: Sequence[str] = ()) -> None:
    """Raise ``LoadError`` unless each ticker has the same dates and closes in Silver and Gold."""
    keys = [*by, "ticker"]
    silver, gold = (
        warehouse.read(spark, table).select(
            *keys,
            F.lit(weight).alias("weight"),
            F.xxhash64("date", "close").alias("fingerprint"),
        )
        for table, weight in ((layers.silver, 1), (layers.gold, -1))
    )
    # Rows present in both tables cancel out in both the weight sum and the fingerprint XOR.
    has_mismatch = (F.sum("weight") != 0) | (F.bit_xor("fingerprint") != 0)
    per_ticker = silver.union(gold).groupBy(*keys).agg(has_mismatch.alias("differs"))
    if n_mismatched := per_ticker.filter("differs").count():
        raise LoadError(
            f"{layers.silver} and {layers.gold} disagree on {n_mismatched} tickers"
        )


def rebuild_from_lines(
    lines: DataFrame, layers: Layers, n_buckets: int = 0, **rules: bool
) -> int:
    """Rebuild both tables from the lines of one snapshot and return their common row count.

    Both are staged and verified before either is published, so a malformed line or a job failure
    during staging leaves the existing tables unchanged.
    """
    spark = lines.sparkSession
    silver = stage_silver(lines, layers.silver, n_buckets, **rules)
    publish_layers(spark, silver, stage_gold(spark, silver, layers.gold))
    return silver.n_rows


def rebuild_from_archive(archive: DataFrame, layers: Layers) -> int:
    """Run :func:`rebuild_from_lines` on the latest snapshot in the archive."""
    lines = get_latest_snapshot(archive)
    return rebuild_from_lines(
        lines, layers, estimate_bucket_count(archive.sparkSession, lines.count())
    )


def load_prices(
    prices: DataFrame, layers: Layers, by: Sequence[str] = (), n_buckets: int = 0
) -> int:
    """Rebuild both tables from prices that have already been cleaned."""
    spark = prices.sparkSession
    silver = stage_layer(prices, layers.silver, by, n_buckets)
    publish_layers(spark, silver, stage_gold(spark, silver, layers.gold, by))
    return silver.n_rows


def _read_by_series(spark: SparkSession, table: str, by: Sequence[str]) -> DataFrame:
    """Read a layer, repartitioning by series if it has too few buckets to use all task slots."""
    df = warehouse.read(spark, table)
    n_slots = get_task_slots(spark)
    has_few_buckets = 0 < TableLayout.of(spark, table).n_buckets < n_slots
    return df.repartition(n_slots, *by, "ticker") if has_few_buckets else df
