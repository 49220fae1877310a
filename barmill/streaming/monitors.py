"""Windowed ingestion and request metrics with exact distinct counts.

Streaming aggregations do not support exact distinct counts, so each job uses a detail table to
record the batch in which each key first appeared in a window. This append-only table is the job's
only state. Each batch looks up its keys there and increments the window counts for the new ones.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from barmill.functions import rules
from barmill.functions.snapshots import is_snapshot
from barmill.functions.times import period_start
from barmill.insights.prompts import MAX_TOKENS_BY_KIND, get_max_tokens
from barmill.operators.cleaning import cast_columns
from barmill.runtime import cached, checkpoint
from barmill.sources.live_tables import LiveTable, null_safe_anti_join
from barmill.sources.partitions import week_partition
from barmill.streaming.batches import get_batch_name, for_each_batch

INGEST_WINDOW_SECONDS = 5 * 60
DEMAND_WINDOW_SECONDS = 60 * 60
_WEEK_PARTITION = week_partition("window_start")


def monitor_ingestion(
    lines: DataFrame, windows_table: str, detail_table: str, shards: int = 0
) -> DataStreamWriter:
    """Count lines, distinct tickers and invalid lines per five-minute window of ``ingested_at``."""
    spark = lines.sparkSession
    detail = _create_weekly_table(
        spark, detail_table, "ticker STRING", shard_by="ticker", shards=shards
    )
    counts_ddl = "n_lines BIGINT, n_tickers BIGINT, n_bad BIGINT, bad_share DOUBLE"
    windows = _create_weekly_table(spark, windows_table, counts_ddl)

    def update_counts(batch: DataFrame) -> None:
        ticker_counts = batch.groupBy("window_start", "ticker").agg(
            F.count("*").alias("n_lines"), F.count_if("is_bad").alias("n_bad")
        )
        with cached(ticker_counts):
            new_tickers = _deduplicate_across_batches(
                ticker_counts.select("window_start", "ticker").dropna(), detail
            )
            increments = ticker_counts.unionByName(
                new_tickers.withColumn("n_tickers", F.lit(1)), True
            )
            bad_share = F.col("n_bad") / F.col("n_lines")
            _increment_counts_idempotently(
                increments.drop("ticker"),
                windows,
                ["window_start"],
                bad_share=bad_share,
            )

    is_bad = (F.isnotnull("fault") | ~rules.is_valid_bar()).alias("is_bad")
    window_start = period_start("ingested_at", INGEST_WINDOW_SECONDS).alias(
        "window_start"
    )
    timestamped_lines = cast_columns(lines.filter(is_snapshot())).filter(
        F.isnotnull("ingested_at")
    )
    return for_each_batch(
        timestamped_lines.select(window_start, "ticker", is_bad), update_counts
    )


def monitor_demand(
    requests: DataFrame, windows_table: str, detail_table: str, shards: int = 0
) -> DataStreamWriter:
    """Compute distinct request and watchlist counts and the token budget per hour and kind.

    A redelivered request is counted once, regardless of how late it arrives.
    """
    spark = requests.sparkSession
    keys_ddl = "kind STRING, counted STRING, id BIGINT"
    detail = _create_weekly_table(
        spark, detail_table, keys_ddl, shard_by="id", shards=shards
    )
    counts_ddl = (
        "kind STRING, n_requests BIGINT, n_watchlists BIGINT, token_budget BIGINT"
    )
    windows = _create_weekly_table(spark, windows_table, counts_ddl)
    window_key = ["window_start", "kind"]

    def update_counts(batch: DataFrame) -> None:
        ids = batch.unpivot(window_key, ["request_id", "watchlist_id"], "counted", "id")
        with cached(ids.dropna().distinct()) as distinct_ids:
            increments = _deduplicate_across_batches(distinct_ids, detail).select(
                *window_key,
                (F.col("counted") == "request_id").cast("int").alias("n_requests"),
                (F.col("counted") == "watchlist_id").cast("int").alias("n_watchlists"),
            )
        token_budget = F.col("n_requests") * get_max_tokens(F.col("kind"))
        _increment_counts_idempotently(
            increments, windows, window_key, token_budget=token_budget
        )

    valid_requests = requests.filter(
        F.isnotnull("requested_at") & F.col("kind").isin(*MAX_TOKENS_BY_KIND)
    )
    window_start = period_start("requested_at", DEMAND_WINDOW_SECONDS).alias(
        "window_start"
    )
    windowed_requests = valid_requests.select(
        "request_id", window_start, "kind", "watchlist_id"
    )
    return for_each_batch(windowed_requests, update_counts)


def _create_weekly_table(
    spark: SparkSession, table: str, columns_ddl: str, **shard_options
) -> LiveTable:
    schema = f"window_start TIMESTAMP, {columns_ddl}, batch STRING"
    return LiveTable.create(
        spark, table, schema, period=_WEEK_PARTITION, **shard_options
    )


def _deduplicate_across_batches(keys: DataFrame, detail: LiveTable) -> DataFrame:
    """Record and return the distinct keys first seen in this batch. Retries return the same keys."""
    batch_name = F.lit(get_batch_name(keys.sparkSession))
    partitions = detail.append_unseen(
        keys.withColumn("batch", batch_name), keys.columns
    )
    return (
        detail.read(keys.sparkSession, partitions)
        .filter(F.col("batch") == batch_name)
        .drop("batch")
    )


def _increment_counts_idempotently(
    increments: DataFrame,
    windows: LiveTable,
    keys: Sequence[str],
    **derived_columns: Column,
) -> None:
    """Add increments to the window counts, skipping windows already updated by this batch."""
    spark = increments.sparkSession
    batch_name = F.lit(get_batch_name(spark))
    sum_exprs = [
        F.zeroifnull(F.sum(name)).alias(name) for name in increments.drop(*keys).columns
    ]
    batch_counts = checkpoint(
        increments.groupBy(*keys).agg(*sum_exprs, batch_name.alias("batch"))
    )
    partitions = windows.partitions_of(batch_counts)
    existing_counts = windows.read(spark, partitions)
    pending_counts = null_safe_anti_join(
        batch_counts, existing_counts.filter(F.col("batch") == batch_name), keys
    )
    last_batch = F.max_by("batch", F.col("batch") == batch_name).alias("batch")
    totals = (
        existing_counts.drop(*derived_columns)
        .unionByName(pending_counts)
        .groupBy(*keys)
        .agg(*sum_exprs, last_batch)
    )
    windows.overwrite(partitions, totals.withColumns(derived_columns))
