"""Read stored files from multiple deployments as ``container``, ``blob_name``, ``content`` rows.

Headers can differ between files. Each file is a single value in one row, so it is small enough to
parse within one task using native Spark expressions. A folder listing has a ``path`` column instead
of the content, and one row per snapshot part file.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barmill.functions.csv_text import (
    parse_header,
    format_name_difference,
    split_fields,
    split_records,
)
from barmill.functions.snapshots import SUCCESS_MARKER, PART_PREFIX, is_snapshot
from barmill.operators.joins import broadcast_if_small, lookup_join
from barmill.operators.ranking import with_global_position
from barmill.runtime import checkpoint, tasks_for_rows
from barmill.schemas import BRONZE_COLUMNS, LINE_ORDER_COLUMNS, SILVER_COLUMNS
from barmill.sources.fields import parse_numbers
from barmill.sources.storage import StoragePath, escape_glob

FILE_KEY = ("container", "blob_name")
_SNAPSHOT_DEPTH = 3


def list_folder(spark: SparkSession, root: str) -> DataFrame:
    """List the files under ``<root>/<container>/<blob_name>`` without reading their content.

    Part files share their snapshot's ``blob_name``, which is null if the snapshot is incomplete.
    """
    folder = StoragePath(spark, root)
    files = spark.read.load(folder.pattern(), "binaryFile", recursiveFileLookup=True)
    rel_path = F.substr("path", F.lit(len(f"{folder}/") + 1))
    parent = F.regexp_replace(rel_path, "/[^/]*$", "")
    depth = F.size(F.split(rel_path, "/")) - 1

    # Spark's file listing excludes success markers, so glob for them at each depth.
    levels = range(_SNAPSHOT_DEPTH, (files.agg(F.max(depth)).first()[0] or 0) + 1)
    markers = [
        marker for n in levels for marker in folder.matching("*/" * n + SUCCESS_MARKER)
    ]
    complete_dirs = spark.createDataFrame(
        [m.rpartition("/")[:1] for m in markers], "complete STRING"
    )
    is_part = (depth >= _SNAPSHOT_DEPTH) & rel_path.rlike(
        rf"/.*\.csv/|/{PART_PREFIX}[^/]*$"
    )
    snapshot_path = F.coalesce("complete", F.when(~is_part, rel_path))
    return (
        files.filter(depth > 0)
        .withColumn("address", F.col("_metadata.file_path"))
        .join(complete_dirs, parent == F.col("complete"), "left")
        .select(
            F.substring_index(rel_path, "/", 1).alias("container"),
            F.regexp_replace(snapshot_path, "^[^/]*/", "").alias("blob_name"),
            F.col("modificationTime").alias("uploaded_at"),
            "path",
            "address",
        )
    )


def get_latest_snapshot_names(files: DataFrame) -> DataFrame:
    """Return one row per container with its latest snapshot name, or null if it has none."""
    snapshot_name = F.when(is_snapshot(), F.col("blob_name"))
    return files.groupBy("container").agg(F.max(snapshot_name).alias("blob_name"))


def get_latest_snapshot_files(files: DataFrame) -> DataFrame:
    """Return the files of each container's latest snapshot, determined by name only."""
    return filter_by_file_keys(
        files, broadcast_if_small(get_latest_snapshot_names(files))
    )


def filter_by_file_keys(files: DataFrame, file_keys: DataFrame) -> DataFrame:
    return files.join(file_keys, list(FILE_KEY), "left_semi")


def read_listed(listing: DataFrame) -> DataFrame:
    """Apply :func:`read_lines` to a subset of :func:`list_folder` rows, opening only those files.

    ``line_no`` is continuous across a snapshot's part files. It follows the stored line order
    columns if present, and part file names otherwise. Only the former requires a sort; the latter
    uses offsets computed from per-part line counts. Compressed files are decompressed.
    """
    parts = checkpoint(
        _add_part_line_counts(checkpoint(listing.select(*FILE_KEY, "path", "address")))
    )
    lines = _number_lines_in_file_order(parts.filter(~F.col("stores_order")))
    parts_to_sort = parts.filter("stores_order")
    if n_lines_to_sort := parts_to_sort.agg(F.sum("n_lines")).first()[0]:
        with tasks_for_rows(listing.sparkSession, n_lines_to_sort):
            return lines.unionByName(_number_lines_in_stored_order(parts_to_sort))
    return lines


def _with_content(listing: DataFrame) -> DataFrame:
    paths = [escape_glob(row.path) for row in listing.select("path").collect()]
    contents = listing.sparkSession.read.text(paths, wholetext=True).select(
        F.col("_metadata.file_path").alias("address"), F.col("value").alias("content")
    )
    return contents.join(broadcast_if_small(listing), "address")


def _add_part_line_counts(listing: DataFrame) -> DataFrame:
    """Add each part's ``n_lines`` and ``n_before`` offset, and its snapshot's ``stores_order``."""
    content = F.col("content")
    snapshot_window = Window.partitionBy(*FILE_KEY)
    has_order_columns = F.arrays_overlap(
        parse_header(content), F.lit(list(LINE_ORDER_COLUMNS))
    )
    part_counts = _with_content(listing).select(
        *listing.columns,
        F.greatest(F.size(split_records(content)) - 1, F.lit(0)).alias("n_lines"),
        has_order_columns.alias("stores_order"),
    )
    return part_counts.withColumns(
        {
            "n_before": F.sum("n_lines").over(snapshot_window.orderBy("path"))
            - F.col("n_lines"),
            "stores_order": F.bool_or("stores_order").over(snapshot_window),
        }
    )


def _number_lines_in_file_order(parts: DataFrame) -> DataFrame:
    lines = read_lines(_with_content(parts), carried=["n_before"])
    return lines.withColumn("line_no", F.col("n_before") + F.col("line_no")).drop(
        "n_before"
    )


def _number_lines_in_stored_order(parts: DataFrame) -> DataFrame:
    lines = read_lines(
        _with_content(parts), carried=["path"], extra_fields=LINE_ORDER_COLUMNS
    )
    stored_order = (F.col(name).try_cast("bigint") for name in LINE_ORDER_COLUMNS)
    numbered = with_global_position(lines, *FILE_KEY, *stored_order, "path", "line_no")
    start_positions = numbered.groupBy(*FILE_KEY).agg(F.min("position").alias("first"))
    return (
        lookup_join(numbered, start_positions, FILE_KEY, spread_by=["position"])
        .withColumn("line_no", F.col("position") - F.col("first") + 1)
        .drop("path", "position", "first", *LINE_ORDER_COLUMNS)
    )


def read_lines(
    files: DataFrame,
    *,
    keep_empty_files: bool = False,
    carried: Sequence[str] = (),
    extra_fields: Sequence[str] = (),
) -> DataFrame:
    """Parse files into one Bronze row per data record, with its file key and 1-based ``line_no``.

    Fields are matched by normalized header name, using the first occurrence of a duplicate name.
    Missing columns, empty fields and unparseable numbers become null. ``fault`` reports a missing
    Silver column or a malformed number. With ``keep_empty_files``, a file with no data records
    yields one row of nulls so that its header is still validated. ``carried`` lists file columns to
    pass through, and ``extra_fields`` lists additional CSV fields to extract as strings.
    """
    passthrough_columns = [*FILE_KEY, *carried]
    fields = [*BRONZE_COLUMNS, *extra_fields]
    header = F.col("_names")
    missing = missing_columns(header)
    records = F.col("_records")
    parsed_files = files.select(
        *passthrough_columns,
        parse_header(F.col("content")).alias("_names"),
        split_records(F.col("content")).alias("_records"),
    ).select(
        *passthrough_columns,
        F.when(missing != "", F.concat(F.lit("missing_columns: "), missing)).alias(
            "_header_fault"
        ),
        F.slice(records, 2, F.size(records)).alias("_records"),
        *(
            (F.array_position(header, name) - 1).cast("int").alias(name)
            for name in fields
        ),
    )
    # Plain ``posexplode`` would add an empty-array filter that splits each file a second time.
    exploded = parsed_files.select(
        "*", F.posexplode_outer(records).alias("_index", "_record")
    )
    if not keep_empty_files:
        exploded = exploded.filter(F.isnotnull("_index"))

    raw_lines = exploded.withColumn("_fields", split_fields(F.col("_record"))).select(
        *passthrough_columns,
        (F.col("_index") + 1).cast("bigint").alias("line_no"),
        *(F.get("_fields", F.col(name)).alias(name) for name in fields),
        "_header_fault",
    )
    lines = parse_numbers(raw_lines).replace("", None, list(BRONZE_COLUMNS))
    return lines.withColumn("fault", F.coalesce("_header_fault", "fault")).drop(
        "_header_fault"
    )


def missing_columns(header: Column) -> Column:
    """Return the comma-separated Silver columns missing from a header, or an empty string."""
    return format_name_difference(F.lit(list(SILVER_COLUMNS)), header)
