"""Incrementally update the Gold table from cleaned bars, which may arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from barmill.jobs.incremental import recompute_affected_metrics
from barmill.runtime import cached, checkpoint
from barmill.schemas import BAR_KEY, GOLD_SCHEMA
from barmill.sources.live_tables import LiveTable
from barmill.sources.partitions import month_partition
from barmill.streaming.batches import for_each_batch


def maintain_metrics(
    bars: DataFrame, gold_table: str, shards: int = 0
) -> DataStreamWriter:
    """Upsert metrics on each batch so that the table covers all bars seen so far.

    The table also stores each bar's volume, so window frames can be rebuilt from it across batches
    and restarts. A late bar updates the rows whose frames include it, and only the affected month
    partitions in its ticker's shard are rewritten.
    """
    layout = {"period": month_partition("date"), "shard_by": "ticker", "shards": shards}
    schema = f"{GOLD_SCHEMA}, volume BIGINT"
    gold = LiveTable.create(bars.sparkSession, gold_table, schema, **layout)

    def upsert_batch(batch: DataFrame) -> None:
        with cached(batch):
            updated_metrics = checkpoint(recompute_affected_metrics(batch, gold_table))
        gold.upsert(updated_metrics, BAR_KEY)

    return for_each_batch(bars.select(*BAR_KEY, "close", "volume"), upsert_batch)
