"""Serve insight requests from a queue."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from barmill.insights.inference import Model, with_responses_or_errors
from barmill.insights.requests import deduplicate_requests
from barmill.insights.routing import route_requests
from barmill.runtime import cached, checkpoint
from barmill.schemas import INPUT_SCHEMAS
from barmill.sources import warehouse
from barmill.sources.live_tables import LiveTable
from barmill.sources.partitions import week_partition
from barmill.streaming.batches import for_each_batch

log = logging.getLogger(__name__)

RESULT_COLUMNS = (
    "request_id",
    "kind",
    "status",
    "n_items",
    "max_tokens",
    "prompt",
    "response",
)
_RESULT_SCHEMA = (
    "request_id BIGINT, kind STRING, status STRING, n_items BIGINT, max_tokens INT, "
    "prompt STRING, response STRING, requested_at TIMESTAMP"
)
_RETRY_SCHEMA = f"{INPUT_SCHEMAS['insight_requests']}, error STRING"


def get_retry_table_name(results_table: str) -> str:
    """Return the table name for requests whose last model call failed, stored with the ``error``."""
    return f"{results_table}_retries"


def serve_insights(
    requests: DataFrame,
    briefings: DataFrame,
    results_table: str,
    model: Model = Model(),
    shards: int = 0,
) -> DataStreamWriter:
    """Write one result per request. Requests with a stored result are never resent to the model.

    Failed requests go to the retry table (see :func:`get_retry_table_name`) and are retried with
    each later batch. Every batch reads ``briefings``, so pass a stored or checkpointed table.
    """
    spark = requests.sparkSession
    week_column = week_partition("requested_at")
    shard_options = {"shard_by": "request_id", "shards": shards}
    LiveTable.create(
        spark, results_table, _RESULT_SCHEMA, period=week_column, **shard_options
    )
    LiveTable.create(
        spark, get_retry_table_name(results_table), _RETRY_SCHEMA, period=week_column
    )
    return for_each_batch(
        requests, lambda batch: _serve_requests(batch, briefings, results_table, model)
    )


def retry_failed(
    briefings: DataFrame, results_table: str, model: Model = Model()
) -> int:
    """Retry failed requests and return how many still fail. Use only while no stream is running."""
    pending_retries = warehouse.read(
        briefings.sparkSession, get_retry_table_name(results_table)
    ).drop("error")
    return (
        0
        if pending_retries.isEmpty()
        else _serve_requests(pending_retries.limit(0), briefings, results_table, model)
    )


def _serve_requests(
    batch: DataFrame, briefings: DataFrame, results_table: str, model: Model
) -> int:
    spark = batch.sparkSession
    results = LiveTable.of(spark, results_table)
    retries = LiveTable.of(spark, get_retry_table_name(results_table))
    pending_retries = warehouse.read(spark, retries.name).drop("error")
    with cached(
        deduplicate_requests(batch.unionByName(pending_retries))
    ) as deduplicated:
        # Duplicates of a request share a timestamp, so any existing result is in the same partition.
        existing_results = results.read(spark, results.partitions_of(deduplicated))
        unprocessed = checkpoint(
            deduplicated.join(existing_results, "request_id", "left_anti")
        )
    responses = checkpoint(
        with_responses_or_errors(route_requests(unprocessed, briefings), model)
    )

    # Write results first: after a crash between the two writes, the anti join skips stale retries.
    succeeded = responses.filter(F.isnull("error")).select(
        *RESULT_COLUMNS, "requested_at"
    )
    warehouse.append(succeeded, results_table)
    failed = responses.filter(F.isnotnull("error")).select(
        *pending_retries.columns, "error"
    )
    retries.overwrite(
        retries.partitions_of(failed.drop("error").union(pending_retries)), failed
    )
    if n_failed := failed.count():
        log.warning(
            "%d requests wait in %s for another model call", n_failed, retries.name
        )
    return n_failed
