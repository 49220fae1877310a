"""Helpers for running batch code on each micro-batch of a stream."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from barmill.runtime import session_settings

_AQE_SETTING = "spark.sql.adaptive.enabled"
_BATCH_NAME_SETTING = "spark.barmill.streaming.batch"


def for_each_batch(
    stream: DataFrame, handler: Callable[[DataFrame], object]
) -> DataStreamWriter:
    """Pass each micro-batch to ``handler``, which must be idempotent."""
    aqe_enabled = stream.sparkSession.conf.get(_AQE_SETTING)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        # A stream may disable AQE in its cloned session. The batch is already planned at this
        # point, so restore the setting to give the handler's queries skew handling.
        settings = {
            _AQE_SETTING: aqe_enabled,
            _BATCH_NAME_SETTING: f"{query_id}/{batch_id}",
        }
        with session_settings(batch.sparkSession, settings):
            handler(batch)

    return stream.writeStream.foreachBatch(process_batch)


def get_batch_name(spark: SparkSession) -> str:
    """Return the unique name of the session's current micro-batch. It is stable across retries."""
    return spark.conf.get(_BATCH_NAME_SETTING)
