"""Run the daily pipeline: ingest, extract, transform and load."""

import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barmill.functions.snapshots import snapshot_name
from barmill.jobs.ingest import land_snapshot
from barmill.jobs.progress import ProgressHook, Stopped, log_progress
from barmill.jobs.rebuild import (
    Layers,
    estimate_bucket_count,
    publish_layers,
    stage_gold,
    stage_silver,
)
from barmill.operators.quality import count_rows_per_ticker
from barmill.runtime import row_limited_splits
from barmill.sources import warehouse
from barmill.sources.landing import LandingFolder
from barmill.sources.quotes import QuoteSource


class StepFailed(RuntimeError):
    """Raised when a step of the daily run fails. Subsequent steps are skipped."""

    def __init__(self, step: str, cause: Exception):
        super().__init__(f"step '{step}' failed: {cause}")
        self.step = step


@dataclass(frozen=True)
class RunResult:
    blob_name: str
    rows_ingested: int
    rows_silver: int
    rows_gold: int
    duration_seconds: int


def run_daily(
    watchlists: DataFrame,
    source: QuoteSource,
    run_time: datetime,
    landing: LandingFolder,
    layers: Layers,
    on_progress: ProgressHook = log_progress,
    *,
    period: str | None = None,
) -> RunResult:
    """Land a snapshot, then rebuild Silver and Gold from the latest one in the landing folder.

    To resume a run interrupted at any point, call this again with the same ``run_time``. If its
    snapshot is already complete, it is reused rather than fetched again. If set, ``period``
    overrides the lookback of every watchlist.
    """
    spark = watchlists.sparkSession
    start_time = time.monotonic()
    name = snapshot_name(run_time, landing.prefix)
    with _wrap_step_errors("ingest"):
        if landing.is_complete(name):
            n_lines = landing.read_fields(name).count()
        else:
            ingest_args = (watchlists, source, run_time, landing, on_progress)
            n_lines = land_snapshot(*ingest_args, period=period).n_lines
    with _wrap_step_errors("extract"):
        latest_name = landing.newest_name()
        lines = landing.read(latest_name)
    with _wrap_step_errors("transform"):
        n_buckets = estimate_bucket_count(spark, n_lines) if latest_name == name else 0
        with row_limited_splits(spark, n_lines):
            silver = stage_silver(lines, layers.silver, n_buckets)
        gold = stage_gold(spark, silver, layers.gold)
    with _wrap_step_errors("load"):
        publish_layers(spark, silver, gold, on_progress)
    return RunResult(
        name, n_lines, silver.n_rows, gold.n_rows, int(time.monotonic() - start_time)
    )


def summarize_run(spark: SparkSession, result: RunResult, layers: Layers) -> DataFrame:
    """Return a single row of run counts and Gold statistics for comparison with other runs."""
    return warehouse.read(spark, layers.gold).agg(
        F.lit(result.blob_name).alias("blob_name"),
        F.lit(result.rows_ingested).cast("bigint").alias("rows_ingested"),
        F.lit(result.rows_silver).cast("bigint").alias("rows_silver"),
        F.count("*").alias("rows_gold"),
        F.count_distinct("ticker").alias("n_tickers"),
        F.avg("close").alias("mean_close"),
        F.avg("volatility_30").alias("mean_volatility"),
        F.lit(result.duration_seconds).cast("bigint").alias("duration_seconds"),
    )


def summarize_tickers(
    spark: SparkSession, landing: LandingFolder, layers: Layers
) -> DataFrame:
    """Return ingested and Silver counts and Gold statistics per ticker in the latest snapshot."""
    name = landing.newest_name()
    counts = count_rows_per_ticker(
        {
            "rows_ingested": landing.read(name),
            "rows_silver": warehouse.read(spark, layers.silver),
        }
    )
    gold_stats = (
        warehouse.read(spark, layers.gold)
        .groupBy("ticker")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.avg("close").alias("mean_close"),
            F.avg("volatility_30").alias("mean_volatility"),
        )
    )
    summary = counts.join(gold_stats, "ticker", "left")
    prefix = F.lit(landing.prefix).alias("prefix")
    blob_name = F.lit(name).alias("blob_name")
    return summary.select(prefix, "ticker", blob_name, *summary.columns[1:])


@contextmanager
def _wrap_step_errors(name: str) -> Iterator[None]:
    try:
        yield
    except Stopped:
        raise
    except Exception as error:
        raise StepFailed(name, error) from error
