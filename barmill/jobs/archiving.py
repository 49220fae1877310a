"""Copy landed CSV snapshots into the columnar archive used by the history reports."""

import logging

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from barmill.runtime import deterministic_splits
from barmill.schemas import BRONZE_COLUMNS, INPUT_SCHEMAS
from barmill.sources import warehouse
from barmill.sources.landing import LandingFolder

log = logging.getLogger(__name__)

ARCHIVE_SCHEMA = f"{INPUT_SCHEMAS['bronze_bars']}, fault STRING"


def archive_snapshots(
    spark: SparkSession, landing: LandingFolder, table: str
) -> list[str]:
    """Append all complete, unarchived snapshots in a single write and return their names.

    Each snapshot becomes a partition. Lines are numbered in file order, continuing from the
    archive's maximum ``line_id``. Unparseable numbers are archived as null, but the line keeps its
    ``fault``, so cleaning treats it the same as the original CSV line.
    """
    warehouse.create_if_absent(spark, table, ARCHIVE_SCHEMA, ["blob_name"])
    # Safe to collect: there is only one row per run.
    max_line_ids = dict(
        warehouse.read(spark, table).groupBy("blob_name").max("line_id").collect()
    )
    new_names = [name for name in landing.snapshot_names() if name not in max_line_ids]
    if new_names:
        line_id = (F.col("line_id") + max(max_line_ids.values(), default=0)).alias(
            "line_id"
        )
        with deterministic_splits(spark):
            lines = landing.read_numbered(new_names)
            numbered = lines.select(line_id, "blob_name", *BRONZE_COLUMNS, "fault")
            n_lines = warehouse.append_without_shuffle(numbered, table)
        log.info("archived %d lines of %d snapshots", n_lines, len(new_names))
    return new_names
