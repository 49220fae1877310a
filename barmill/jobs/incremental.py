"""Incrementally update existing tables from a new snapshot, preserving their history.

Only the months covered by the snapshot are compared, and only those with changes are rewritten.
Table schemas stay the same; per-row outcomes are returned rather than stored.
"""

import logging
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barmill.operators import merging
from barmill.operators.joins import broadcast_if_small
from barmill.operators.metrics import LOOKBACK_ROWS, affected_metrics
from barmill.runtime import cached, checkpoint
from barmill.schemas import BAR_KEY, GOLD_COLUMNS, SILVER_COLUMNS
from barmill.sources import warehouse
from barmill.sources.live_tables import LiveTable
from barmill.sources.partitions import build_partition_filter, source_of

log = logging.getLogger(__name__)

# Upper bound on the window frame lookback for a ticker that trades daily.
TYPICAL_WINDOW_SPAN = timedelta(days=60)


@dataclass(frozen=True)
class UpsertResult:
    """Upsert counts. ``actions`` labels each incoming key as inserted, updated or unchanged."""

    n_inserted: int
    n_updated: int
    actions: DataFrame


def append_new_days(incoming: DataFrame, table: str) -> int:
    """Append Silver rows newer than each ticker's latest stored date and return the row count.

    The table must exist. Existing rows are never modified, and a rerun appends nothing.
    """
    existing = warehouse.read(incoming.sparkSession, table)
    new_rows = merging.filter_incremental_rows(existing, incoming)
    n_rows = warehouse.append(warehouse.prepare_for_sink(new_rows), table)
    log.info("appended %d rows to %s", n_rows, table)
    return n_rows


def upsert_silver(incoming: DataFrame, table: str) -> UpsertResult:
    """Upsert Silver rows into an existing table.

    No rows are deleted. A failure leaves the table unchanged, and a rerun rewrites no files.
    """
    silver = LiveTable.of(incoming.sparkSession, table)
    with cached(incoming):
        existing = silver.read(incoming.sparkSession, silver.partitions_of(incoming))
        classified = checkpoint(merging.with_merge_action(existing, incoming))
    silver.upsert(
        classified.filter(F.col("action") != "unchanged").select(*SILVER_COLUMNS),
        BAR_KEY,
    )
    counts = (
        F.count_if(F.col("action") == action) for action in ("inserted", "updated")
    )
    result = UpsertResult(
        *classified.agg(*counts).first(), classified.select(*BAR_KEY, "action")
    )
    log.info(
        "inserted %d and updated %d rows of %s",
        result.n_inserted,
        result.n_updated,
        table,
    )
    return result


def refresh_gold(incoming: DataFrame, silver_table: str, gold_table: str) -> DataFrame:
    """Recompute the Gold rows that new or corrected bars can affect and return their keys.

    Changes are detected against Silver, so refresh Gold before upserting Silver. If that upsert
    fails, rerunning both steps detects the same rows again.
    """
    spark = incoming.sparkSession
    silver = LiveTable.of(spark, silver_table)
    with cached(incoming):
        existing = silver.read(spark, silver.partitions_of(incoming))
        input_columns = [*BAR_KEY, "close", "volume"]
        changed_bars = checkpoint(
            incoming.select(*input_columns).join(existing, input_columns, "left_anti")
        )
    recomputed = checkpoint(
        recompute_affected_metrics(changed_bars, silver_table).select(*GOLD_COLUMNS)
    )
    LiveTable.of(spark, gold_table).upsert(recomputed, BAR_KEY)
    return recomputed.select(*BAR_KEY)


def recompute_affected_metrics(bars: DataFrame, table: str) -> DataFrame:
    """Compute metrics for ``bars`` and for the table rows whose window frames include them.

    The table must have close and volume columns. Only the shards for these tickers are read, and
    older months only if a ticker has too few lookback rows. ``bars`` is evaluated multiple times.
    """
    spark = bars.sparkSession
    partition_columns = LiveTable.of(spark, table).partition_by
    sharded = LiveTable(
        table, [column for column in partition_columns if source_of(column) == "ticker"]
    )
    shard_filter = build_partition_filter(
        sharded.partition_by, sharded.partitions_of(bars)
    )
    start_date = bars.agg(F.min("date")).first()[0] or date.max
    cutoff_date = max(start_date, date.min + TYPICAL_WINDOW_SPAN) - TYPICAL_WINDOW_SPAN

    tickers = broadcast_if_small(bars.select("ticker").distinct())
    existing = warehouse.read(spark, table, where=shard_filter, since=cutoff_date)
    existing = existing.join(tickers, "ticker", "left_semi")
    lookback_counts = (
        existing.filter(F.col("date") < F.lit(start_date)).groupBy("ticker").count()
    )
    sparse_tickers = tickers.join(
        lookback_counts.filter(F.col("count") >= LOOKBACK_ROWS), "ticker", "left_anti"
    )
    if not (sparse_tickers := broadcast_if_small(sparse_tickers)).isEmpty():
        older_rows = warehouse.read(
            spark, table, where=shard_filter & (F.col("date") < F.lit(cutoff_date))
        )
        existing = existing.union(
            older_rows.join(sparse_tickers, "ticker", "left_semi")
        )
    return affected_metrics(merging.mark_upserted(existing, bars))
