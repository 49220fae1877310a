"""Incrementally update the Silver table from a stream of lines or files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from barmill.functions import rules
from barmill.functions.snapshots import is_snapshot
from barmill.operators import cleaning
from barmill.operators.deployments import validate_files
from barmill.operators.history import ARCHIVE_ORDER
from barmill.operators.joins import broadcast_if_small
from barmill.runtime import cached, tasks_for_rows
from barmill.schemas import BAR_KEY, SILVER_COLUMNS, SILVER_SCHEMA
from barmill.sources.live_tables import LiveTable
from barmill.sources.partitions import month_partition
from barmill.sources.stored_files import FILE_KEY
from barmill.streaming.batches import for_each_batch

_SOURCE_LINE = "blob_name STRING, line_id BIGINT"
_SOURCE_FILE = "container STRING, blob_name STRING"


def upsert_lines(
    lines: DataFrame, silver_table: str, withdrawn_table: str, shards: int = 0
) -> DataStreamWriter:
    """Upsert the latest snapshot line per ticker and date, deleting the row if it is invalid.

    Each Silver row records its source line, and ``withdrawn_table`` stores tombstones for invalid
    lines, so a late-arriving older line cannot overwrite a row or restore a deleted one. No state
    is needed beyond these tables. Sort parallelism scales with batch and table size.
    """
    spark = lines.sparkSession
    layout = {"period": month_partition("date"), "shard_by": "ticker", "shards": shards}
    silver = LiveTable.create(
        spark, silver_table, f"{SILVER_SCHEMA}, {_SOURCE_LINE}", **layout
    )
    tombstone_schema = f"ticker STRING, date DATE, {_SOURCE_LINE}"
    tombstones = LiveTable.create(spark, withdrawn_table, tombstone_schema, **layout)

    def process_batch(batch_df: DataFrame) -> None:
        session = batch_df.sparkSession
        n_lines = batch_df.count()
        typed_df = cleaning.filter_keyed_lines(batch_df).select(
            *SILVER_COLUMNS, *ARCHIVE_ORDER
        )
        with tasks_for_rows(session, n_lines), cached(
            _deduplicate_lines(typed_df)
        ) as updates_df:
            invalid_df = updates_df.filter(~rules.is_valid_bar()).select(
                *BAR_KEY, *ARCHIVE_ORDER
            )
            tombstones.append_unseen(invalid_df, ARCHIVE_ORDER)

            affected_partitions = silver.partitions_of(updates_df)
            existing_df = silver.read(session, affected_partitions)
            tombstones_df = tombstones.read(
                session, tombstones.partitions_of(updates_df)
            )
            candidates_df = updates_df.unionByName(existing_df).unionByName(
                tombstones_df, allowMissingColumns=True
            )
            with tasks_for_rows(session, candidates_df.count()):
                silver.overwrite(
                    affected_partitions,
                    cleaning.to_silver(
                        _deduplicate_lines(candidates_df), ARCHIVE_ORDER
                    ),
                )

    return for_each_batch(lines.filter(is_snapshot()), process_batch)


def refresh_from_files(
    files: DataFrame, silver_table: str, verdicts_table: str, shards: int = 0
) -> DataStreamWriter:
    """Refresh each container's Silver rows from its latest valid snapshot.

    ``verdicts_table`` records every snapshot received, with a ``reason`` if it was rejected.
    Rejected and stale files leave Silver unchanged.
    """
    spark = files.sparkSession
    layout = {"shard_by": "container", "shards": shards}
    silver = LiveTable.create(
        spark, silver_table, f"{_SOURCE_FILE}, {SILVER_SCHEMA}", **layout
    )
    validation_log = LiveTable.create(
        spark, verdicts_table, f"{_SOURCE_FILE}, reason STRING", **layout
    )

    def process_batch(batch_df: DataFrame) -> None:
        validation = validate_files(batch_df)
        log_partitions = validation_log.append_unseen(validation.verdicts, FILE_KEY)
        valid_files_df = validation_log.read(
            batch_df.sparkSession, log_partitions
        ).filter(F.isnull("reason"))
        latest_files_df = valid_files_df.groupBy("container").agg(
            F.max("blob_name").alias("blob_name")
        )
        files_to_load_df = broadcast_if_small(
            latest_files_df.join(validation.verdicts, list(FILE_KEY), "left_semi")
        )
        if affected_partitions := silver.partitions_of(files_to_load_df):
            existing_df = silver.read(batch_df.sparkSession, affected_partitions)
            unchanged_df = existing_df.join(files_to_load_df, "container", "left_anti")
            updates_df = validation.silver.join(
                files_to_load_df, list(FILE_KEY), "left_semi"
            )
            silver.overwrite(affected_partitions, unchanged_df.unionByName(updates_df))

    return for_each_batch(files.filter(is_snapshot()), process_batch)


def _deduplicate_lines(lines: DataFrame) -> DataFrame:
    return cleaning.keep_last(lines, order=ARCHIVE_ORDER).drop("n_lines")
