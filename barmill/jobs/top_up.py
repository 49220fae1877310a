"""Daily incremental load that fetches new dates and reloads full histories only when needed.

Providers restate a ticker's history after a split or dividend. Each fetch therefore starts at the
ticker's last stored date: if that close is unchanged, the new bars can safely be appended.
"""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barmill.functions.times import as_utc, period_start_day
from barmill.jobs.incremental import recompute_affected_metrics
from barmill.jobs.ingest import land_requests
from barmill.jobs.progress import Milestone, ProgressHook, log_progress
from barmill.jobs.rebuild import Layers, verify_layers
from barmill.operators.cleaning import clean
from barmill.operators.joins import broadcast_if_small
from barmill.operators.merging import RESTATEMENT_TOLERANCE
from barmill.operators.metrics import to_gold
from barmill.runtime import checkpoint, row_limited_splits
from barmill.schemas import BAR_KEY, GOLD_COLUMNS, SILVER_COLUMNS
from barmill.sources import warehouse
from barmill.sources.landing import LandingFolder
from barmill.sources.live_tables import LiveTable, null_safe_anti_join
from barmill.sources.quotes import QuoteSource
from barmill.sources.watchlists import members

log = logging.getLogger(__name__)

NEW_DAYS_PREFIX = "new_days"
HISTORIES_PREFIX = "histories"


@dataclass(frozen=True)
class TopUpResult:
    """``actions`` lists the tickers that were ``appended``, ``reloaded`` or ``new``.

    All other tickers are unchanged. ``skipped`` lists those whose fetch failed, with the ``error``.
    """

    actions: DataFrame
    skipped: DataFrame


def top_up(
    watchlists: DataFrame,
    source: QuoteSource,
    run_time: datetime,
    landing: LandingFolder,
    layers: Layers,
    on_progress: ProgressHook = log_progress,
) -> TopUpResult:
    """Incrementally update existing Silver and Gold tables for every watched ticker.

    Gold is updated first and change detection relies only on Silver, so a run interrupted between
    the two writes can be recovered by rerunning it. Rerunning after a completed run changes no rows.
    """
    spark = watchlists.sparkSession
    today = as_utc(run_time).date()

    def fetch_bars(
        tickers: DataFrame, start: Column, prefix: str
    ) -> tuple[DataFrame, DataFrame]:
        """Land the bars after ``start`` and return the cleaned bars and the failed tickers."""
        period_cols = {"start": start, "end": F.lit(today)}
        entry_cols = {"watchlist_id": F.lit(0), "entry_no": F.lit(0)}
        requests = tickers.withColumns(period_cols | entry_cols).select(
            *entry_cols, "ticker", *period_cols
        )
        snapshot = land_requests(
            requests, source, run_time, landing.under(prefix), allow_empty=True
        )
        failed = snapshot.skipped.filter(F.col("status") == "failed").select(
            "ticker", "error"
        )
        with row_limited_splits(spark, snapshot.n_lines):
            return checkpoint(clean(landing.read(snapshot.name))), checkpoint(failed)

    latest_closes = (
        warehouse.read(spark, layers.silver)
        .groupBy("ticker")
        .agg(
            F.max("date").alias("last_day"),
            F.max_by("close", "date").alias("last_close"),
        )
    )
    tickers = members(watchlists).select("ticker").distinct()
    watched = checkpoint(tickers.join(latest_closes, "ticker", "left"))
    existing = watched.filter(F.isnotnull("last_day"))
    recent_bars, failed = fetch_bars(
        existing, F.date_sub("last_day", 1), NEW_DAYS_PREFIX
    )

    day, last_day = F.col("date"), F.col("last_day")
    close_matches = (
        F.abs(F.col("close") / F.col("last_close") - 1) <= RESTATEMENT_TOLERANCE
    )
    matching_bars = recent_bars.join(existing, "ticker").filter(
        (day == last_day) & close_matches
    )
    to_append = checkpoint(matching_bars.select("ticker", "last_day"))
    new_bars = (
        recent_bars.join(to_append, "ticker")
        .filter(day > last_day)
        .select(*SILVER_COLUMNS)
    )
    new_bars = checkpoint(new_bars)

    to_backfill = watched.join(to_append, "ticker", "left_anti").join(
        failed, "ticker", "left_anti"
    )
    histories, failed_backfills = fetch_bars(
        to_backfill, period_start_day("max", today), HISTORIES_PREFIX
    )
    backfilled = broadcast_if_small(watched.join(histories, "ticker", "left_semi"))

    new_metrics = recompute_affected_metrics(new_bars, layers.silver).select(
        *GOLD_COLUMNS
    )
    _upsert_and_replace_tickers(
        layers.gold, checkpoint(new_metrics.union(to_gold(histories))), backfilled
    )
    on_progress(Milestone.GOLD_PUBLISHED)
    _upsert_and_replace_tickers(layers.silver, new_bars.union(histories), backfilled)
    on_progress(Milestone.SILVER_PUBLISHED)
    verify_layers(spark, layers)

    skipped = failed.union(failed_backfills)
    if n_skipped := skipped.count():
        log.warning("skipped %d tickers whose fetch failed", n_skipped)
    actions = to_append.select("ticker", F.lit("appended").alias("action")).union(
        backfilled.select(
            "ticker", F.when(last_day.isNull(), "new").otherwise("reloaded")
        )
    )
    return TopUpResult(actions, skipped)


def _upsert_and_replace_tickers(
    table_name: str, updates: DataFrame, replaced_tickers: DataFrame
) -> None:
    """Upsert ``updates`` and delete all other rows for ``replaced_tickers``."""
    spark = updates.sparkSession
    table = LiveTable.of(spark, table_name)
    stale_rows = warehouse.read(spark, table_name).join(
        replaced_tickers, "ticker", "left_semi"
    )
    partitions = table.partitions_of(updates.unionByName(stale_rows))
    other_rows = table.read(spark, partitions).join(
        replaced_tickers, "ticker", "left_anti"
    )
    table.overwrite(
        partitions,
        null_safe_anti_join(other_rows, updates, BAR_KEY).unionByName(updates),
    )
