"""Read CSV snapshots with Spark's built-in reader, using the same dialect for files and folders.

A quoted field may span lines, and Spark cannot split files in multiline mode. Each snapshot is
therefore checked for lines with an unclosed quote first. If it has none, it is split across tasks
as usual.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from barmill.functions.csv_text import has_unclosed_quote, split_fields
from barmill.operators.ranking import with_global_position, with_position_from_offsets
from barmill.runtime import create_scratch_folder
from barmill.schemas import (
    BRONZE_COLUMNS,
    LINE_ORDER_COLUMNS,
    SILVER_COLUMNS,
    normalized,
)
from barmill.sources.storage import StoragePath

_DIALECT = {"header": True, "escape": '"'}
WRITE_OPTIONS = {
    **_DIALECT,
    # Spark trims whitespace on write by default, which would change a padded ticker's identity.
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
}
# With a null marker that never occurs, an empty field reads as null and "" as an empty string.
_READ_OPTIONS = {**_DIALECT, "nullValue": "\0"}


@dataclass(frozen=True)
class SnapshotGroup:
    """A group of snapshots under ``root`` that are either all files or all folders."""

    spark: SparkSession
    root: StoragePath
    names: Sequence[str]
    are_files: bool

    def patterns(self) -> list[str]:
        return [(self.root / name).pattern() for name in self.names]

    def name_of_row(self) -> Column:
        file = self.root.relative_name(F.col("_metadata.file_path"))
        folder = F.regexp_replace(file, "/[^/]*$", "")
        return (file if self.are_files else folder).alias("blob_name")


@dataclass(frozen=True)
class Scan:
    """A single CSV scan over snapshots that share a header and multiline mode."""

    snapshots: SnapshotGroup
    header: Sequence[str]
    spans_lines: bool

    def records(self) -> DataFrame:
        """Return ``blob_name``, ``place`` and string columns ``field_0``, ``field_1``, etc."""
        header = self.header or [""]
        field_names = [f"field_{index}" for index in range(len(header))]
        # Using the header as the schema makes Spark reject part files with a different header.
        # This requires unique, non-empty column names.
        can_validate = len({column.lower() for column in header}) == len(
            header
        ) and all(header)
        columns = header if can_validate else field_names
        df = self.snapshots.spark.read.options(**_READ_OPTIONS).csv(
            self.snapshots.patterns(),
            StructType([StructField(column, StringType()) for column in columns]),
            enforceSchema=not can_validate,
            multiLine=self.spans_lines,
        )
        return df.toDF(*field_names).select(
            self.snapshots.name_of_row(), _place(), *field_names
        )

    def fields(self) -> DataFrame:
        """Return ``blob_name``, ``line_id`` and the Bronze columns.

        Raises ``ValueError`` if a column required by Silver is missing.
        """
        column_names = [normalized(column) for column in self.header]
        if missing := sorted(set(SILVER_COLUMNS) - set(column_names)):
            raise ValueError(
                f"{self.snapshots.names[0]} lacks the columns {', '.join(missing)}"
            )

        def get_field(column: str) -> Column:
            if column not in column_names:
                return F.lit(None).cast("string")
            return F.col(f"field_{column_names.index(column)}")

        if _has_order_columns(self.header):
            sort_keys = [
                F.lit(""),
                *(get_field(column).cast("bigint") for column in LINE_ORDER_COLUMNS),
            ]
        else:
            sort_keys = [
                F.col("place.file"),
                F.lit(0),
                F.col("place.split"),
                F.col("place.row"),
            ]
        line_id = F.struct(
            *(key.alias(f"key_{index}") for index, key in enumerate(sort_keys))
        )
        bronze_columns = (get_field(column).alias(column) for column in BRONZE_COLUMNS)
        return self.records().select(
            "blob_name", line_id.alias("line_id"), *bronze_columns
        )


def plan_scans(
    spark: SparkSession, root: StoragePath, names: Sequence[str]
) -> list[Scan]:
    """Group snapshots into scans, using only a few Spark jobs regardless of the snapshot count."""
    groups, visible = [], defaultdict(list)
    for name in names:
        is_file = (root / name).is_file()
        if is_file and name.rpartition("/")[2].startswith(("_", ".")):
            groups.append(_HiddenFileCopy.of(spark, root, name))
        else:
            visible[is_file].append(name)
    groups += [
        SnapshotGroup(spark, root, members, are_files)
        for are_files, members in visible.items()
    ]
    return [scan for group in groups for scan in _plan_group_scans(group)]


def read_fields_with_line_ids(scans: Sequence[Scan]) -> DataFrame:
    """Read all scans and assign a sequential, 1-based ``line_id`` ordered by snapshot and line.

    Lines already in file order are numbered in place; only snapshots with explicit order columns
    are sorted. The files are scanned twice, so call this and save its result within the same
    ``deterministic_splits`` context.
    """
    dfs = []
    if ordered_dfs := [
        scan.fields() for scan in scans if not _has_order_columns(scan.header)
    ]:
        sort_keys = {
            "file": "line_id.key_0",
            "split": "line_id.key_2",
            "slot": "line_id.key_3",
        }
        lines = reduce(DataFrame.union, ordered_dfs)
        dfs.append(
            lines.withColumns({name: F.col(key) for name, key in sort_keys.items()})
        )
    if unordered_dfs := [
        scan.fields() for scan in scans if _has_order_columns(scan.header)
    ]:
        lines = with_global_position(
            reduce(DataFrame.union, unordered_dfs), "blob_name", "line_id"
        )
        sort_keys = {"file": F.lit(""), "split": F.lit(0)}
        dfs.append(lines.withColumns(sort_keys).withColumnRenamed("position", "slot"))
    lines = reduce(DataFrame.unionByName, dfs).drop("line_id")
    numbered_df = with_position_from_offsets(
        lines, ["blob_name", "file", "split"], "slot"
    )
    return numbered_df.select(
        "blob_name", F.col("position").alias("line_id"), *BRONZE_COLUMNS
    )


@dataclass(frozen=True)
class _HiddenFileCopy(SnapshotGroup):
    """A readable copy of a hidden file, since Spark skips names that start with ``_`` or ``.``."""

    @classmethod
    def of(cls, spark: SparkSession, root: StoragePath, name: str) -> SnapshotGroup:
        folder = StoragePath(spark, create_scratch_folder(spark))
        (root / name).copy_to(folder / "copy.csv")
        return cls(spark, folder, [name], are_files=True)

    def patterns(self) -> list[str]:
        return [self.root.pattern()]

    def name_of_row(self) -> Column:
        return F.lit(self.names[0]).alias("blob_name")


def _plan_group_scans(group: SnapshotGroup) -> list[Scan]:
    line = F.col("value")
    lines = group.spark.read.text(group.patterns()).filter(line != "")
    if len(group.names) == 1:
        # The pipeline's own part files are small enough to read whole, so skip the multiline check.
        header_row = lines.select(split_fields(line)).first()
        if header_row and _has_order_columns(header_row[0]) and not group.are_files:
            return [Scan(group, header_row[0], spans_lines=True)]

    # A compressed part file is a single split, so all its lines reach the aggregation. With
    # ``collect_set``, Spark keeps one buffer per snapshot, whereas ``bool_or`` would force a sort.
    any_unclosed_quote = F.array_contains(F.collect_set(has_unclosed_quote(line)), True)
    formats_df = (
        lines.filter(
            (F.col("_metadata.file_block_start") == 0) | has_unclosed_quote(line)
        )
        .select(group.name_of_row(), _place(), line)
        .groupBy("blob_name")
        .agg(split_fields(F.min_by(line, "place")), any_unclosed_quote)
    )
    formats = {
        name: (tuple(header), multiline)
        for name, header, multiline in formats_df.collect()
    }
    names_by_format = defaultdict(list)
    for name in group.names:
        names_by_format[formats.get(name, ((), False))].append(name)
    return [
        Scan(replace(group, names=names), *fmt)
        for fmt, names in names_by_format.items()
    ]


def _has_order_columns(header: Sequence[str]) -> bool:
    return set(LINE_ORDER_COLUMNS) <= set(map(normalized, header))


def _place() -> Column:
    """Return a struct of sort keys that restores line order across files and file splits."""
    return F.struct(
        F.col("_metadata.file_name").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("row"),
    ).alias("place")
