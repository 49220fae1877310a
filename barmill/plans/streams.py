"""Streaming jobs, each run by replaying a full table in batches with a restart after each batch.

Each query returns the job's output table after the final batch.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barmill.insights.inference import Model, resolve_model
from barmill.insights.routing import build_briefing_lookup
from barmill.jobs.batch_inference import FailedCallsError
from barmill.plans.inputs import AS_OF, stored_prices
from barmill.plans.insights import history_text, market_context
from barmill.runtime import checkpoint, create_scratch_folder
from barmill.schemas import BAR_KEY, GOLD_COLUMNS, SILVER_COLUMNS
from barmill.sources import warehouse
from barmill.sources.datasets import read_input
from barmill.sources.stored_files import FILE_KEY
from barmill.streaming import alerts, gold, monitors, quotes, serving, silver
from barmill.streaming.replay import assign_deliveries_by_date, replay

ROWS_PER_SHARD = 5_000_000
FILES_PER_SHARD = 20_000


def stream_snapshot_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh each deployment's Silver rows from its latest loadable snapshot as files arrive."""
    table, validation_table = _make_scratch_table_names(
        spark, "silver_prices", "snapshot_verdicts"
    )
    files = read_input(spark, data_dir, "blob_files")
    n_shards = _compute_shard_count(files, FILES_PER_SHARD)
    replay(
        files,
        lambda stream: silver.refresh_from_files(
            stream, table, validation_table, n_shards
        ),
    )
    return warehouse.read(spark, table).select(*FILE_KEY, *SILVER_COLUMNS)


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming Bronze rows into Silver, applying corrections and deleting invalid bars."""
    table, tombstone_table = _make_scratch_table_names(
        spark, "silver_prices", "withdrawn_days"
    )
    bronze_bars = read_input(spark, data_dir, "bronze_bars")
    n_shards = _compute_shard_count(bronze_bars)
    replay(
        bronze_bars,
        lambda stream: silver.upsert_lines(stream, table, tombstone_table, n_shards),
    )
    return warehouse.read(spark, table).select(*SILVER_COLUMNS, "blob_name")


def stream_gold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update Gold incrementally, recomputing subsequent rows when a bar arrives late."""
    (table,) = _make_scratch_table_names(spark, "gold_metrics")
    bars = stored_prices(spark, data_dir).select(*BAR_KEY, "close", "volume")
    n_shards = _compute_shard_count(bars)
    replay(bars, lambda stream: gold.maintain_metrics(stream, table, n_shards))
    return warehouse.read(spark, table).select(*GOLD_COLUMNS)


def stream_latest_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of each ticker's latest valid close and change from the previous close."""
    (table,) = _make_scratch_table_names(spark, "quote_board")
    bronze_bars = read_input(spark, data_dir, "bronze_bars")
    n_shards = _compute_shard_count(bronze_bars)
    replay(bronze_bars, lambda stream: quotes.maintain_board(stream, table, n_shards))
    return warehouse.read(spark, table).select(*quotes.BOARD_COLUMNS)


def stream_trend_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per moving average crossover for each ticker as daily bars arrive."""
    output_dir = create_scratch_folder(spark)
    bars = stored_prices(spark, data_dir).select(*BAR_KEY, "close")
    replay(
        bars,
        lambda stream: alerts.append_alerts(stream, output_dir),
        assign_deliveries_by_date(bars),
    )
    return spark.read.schema(alerts.ALERT_SCHEMA).parquet(output_dir)


def stream_ingest_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming rows, distinct tickers and invalid bars per five-minute ingestion window."""
    table, detail_table = _make_scratch_table_names(
        spark, "ingest_windows", "ingest_by_ticker"
    )
    bronze_bars = read_input(spark, data_dir, "bronze_bars")
    n_shards = _compute_shard_count(bronze_bars)
    replay(
        bronze_bars,
        lambda stream: monitors.monitor_ingestion(
            stream, table, detail_table, n_shards
        ),
    )
    return warehouse.read(spark, table).drop("batch")


def stream_request_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate request counts and token budgets per hour and kind, deduplicating redeliveries."""
    table, detail_table = _make_scratch_table_names(
        spark, "demand_windows", "counted_requests"
    )
    requests = read_input(spark, data_dir, "insight_requests")
    n_shards = _compute_shard_count(requests)
    replay(
        requests,
        lambda stream: monitors.monitor_demand(stream, table, detail_table, n_shards),
    )
    return warehouse.read(spark, table).drop("batch")


def stream_insight_serving(
    spark: SparkSession, data_dir: str, model: Model | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Write one result for each summary, question and deep dive request in the stream."""
    (table,) = _make_scratch_table_names(spark, "insights")
    model = resolve_model(spark, model)
    lookup = checkpoint(
        build_briefing_lookup(
            market_context(spark, data_dir), history_text(spark, data_dir, as_of)
        )
    )
    requests = read_input(spark, data_dir, "insight_requests")
    n_shards = _compute_shard_count(requests)
    replay(
        requests,
        lambda stream: serving.serve_insights(stream, lookup, table, model, n_shards),
    )
    if n_failed := serving.retry_failed(lookup, table, model):
        raise FailedCallsError(
            f"{n_failed} requests wait in {serving.get_retry_table_name(table)}"
        )
    return warehouse.read(spark, table).select(*serving.RESULT_COLUMNS)


def _compute_shard_count(df: DataFrame, rows_per_shard: int = ROWS_PER_SHARD) -> int:
    return 1 + df.count() // rows_per_shard


def _make_scratch_table_names(spark: SparkSession, *names: str) -> list[str]:
    database = warehouse.create_scratch_database(spark)
    return [f"{database}.{name}" for name in names]
