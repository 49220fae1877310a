"""Validate and clean files from multiple deployments at once, treating each independently."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barmill.functions.csv_text import parse_header, format_name_difference
from barmill.functions.snapshots import is_snapshot, snapshot_time
from barmill.operators import cleaning
from barmill.operators.joins import broadcast_if_small, salted_join
from barmill.operators.ranking import with_global_position
from barmill.runtime import checkpoint
from barmill.schemas import SILVER_COLUMNS
from barmill.sources.stored_files import FILE_KEY, missing_columns, read_lines


@dataclass(frozen=True)
class FileValidationResult:
    """Per-file validation results and the Silver rows of the files that passed.

    ``verdicts`` has one row per file, with a null ``reason`` if the file can be loaded.
    ``silver`` has the Silver rows of those files, with their ``container`` and ``blob_name``.
    """

    verdicts: DataFrame
    silver: DataFrame


def validate_files(files: DataFrame) -> FileValidationResult:
    """Parse each file once, rejecting the entire file if its header or any line is malformed."""
    typed = cleaning.cast_columns(read_lines(files, keep_empty_files=True))
    group_keys = (*FILE_KEY, "fault")
    deduplicated = checkpoint(
        cleaning.keep_last(
            typed.select(*group_keys, *SILVER_COLUMNS, "line_no"),
            group_keys,
            ["line_no"],
        )
    )
    verdicts = deduplicated.groupBy(*FILE_KEY).agg(F.min("fault").alias("reason"))
    rejected = deduplicated.filter(F.isnotnull("fault")).select(*FILE_KEY).distinct()
    accepted = deduplicated.join(
        broadcast_if_small(rejected), list(FILE_KEY), "left_anti"
    )
    return FileValidationResult(verdicts, cleaning.to_silver(accepted, FILE_KEY))


def snapshot_catalog(files: DataFrame) -> DataFrame:
    """List each container's snapshots, numbered by name, with run time, size and a latest flag."""
    sizes = _number_snapshots(
        files, F.octet_length("content").cast("bigint").alias("n_bytes")
    )
    position_bounds = sizes.groupBy("container").agg(
        F.min("position").alias("first"), F.max("position").alias("last")
    )
    return salted_join(
        sizes, position_bounds, ["container"], spread_by=["blob_name"]
    ).select(
        *FILE_KEY,
        (F.col("position") - F.col("first") + 1).cast("int").alias("position"),
        (F.col("position") == F.col("last")).alias("is_latest"),
        snapshot_time(F.col("blob_name")).alias("snapshot_time"),
        "n_bytes",
    )


def detect_schema_drift(files: DataFrame) -> DataFrame:
    """Report each snapshot's missing Silver columns and its added and removed columns.

    ``added`` and ``removed`` are relative to the container's previous snapshot and are null for
    its first snapshot.
    """
    columns = F.col("names")
    prev_columns = F.col("before")
    headers = _number_snapshots(files, parse_header(F.col("content")).alias("names"))
    prev_headers = headers.select(
        "container", (F.col("position") + 1).alias("position"), columns.alias("before")
    )
    return headers.join(prev_headers, ["container", "position"], "left").select(
        *FILE_KEY,
        F.size(columns).alias("n_columns"),
        missing_columns(columns).alias("missing"),
        format_name_difference(columns, prev_columns).alias("added"),
        format_name_difference(prev_columns, columns).alias("removed"),
    )


def _number_snapshots(files: DataFrame, value_col: Column) -> DataFrame:
    """Select ``value_col`` per snapshot, numbered globally so large containers span many tasks."""
    return with_global_position(
        files.filter(is_snapshot()).select(*FILE_KEY, value_col), *FILE_KEY
    )
