"""Parquet tables in Spark's catalog. Column names are stored in upper case and read in lower case.

A table is replaced in two steps: :func:`stage` writes the new version to a separate folder, and
:func:`publish` registers it under the table's name. Readers never see a mix of versions, and a job
that fails before publishing leaves the table unchanged. Old files are retained for active readers;
:func:`list_superseded_folders` lists them for cleanup.
"""

import dataclasses
import json
import math
import re
import uuid
from collections.abc import Sequence
from contextlib import ExitStack
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from barmill.operators.joins import size_in_bytes
from barmill.runtime import (
    cached,
    create_scratch_folder,
    get_task_slots,
    concurrent_partition_writes,
)
from barmill.sources.partitions import derive, month_partition, source_of
from barmill.sources.storage import StoragePath
from barmill.sources.table_layout import (
    TableLayout,
    quoted,
    quote_table_name,
    describe_table,
)

# Marker file written to a folder on publish. Contains the table layout.
PUBLISHED_MARKER = "_PUBLISHED"
# In-memory size bounds for one bucket across all partitions. Smaller buckets use idle cores.
MIN_BUCKET_BYTES = 2**25
MAX_BUCKET_BYTES = 2**30
_VERSION_SUFFIX = r"__\d{20}_[0-9a-f]{8}"


class MissingTableError(LookupError):
    """Raised when a required table does not exist."""


@dataclasses.dataclass(frozen=True)
class StagedTable:
    """A new version of ``target``, readable as the table ``name`` until it is published."""

    target: str
    name: str
    layout: TableLayout
    n_rows: int


def create_scratch_database(spark: SparkSession) -> str:
    """Create a database in a scratch folder for this application's temporary tables."""
    name = f"barmill_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {quote_table_name(name)} LOCATION ?",
        args=[create_scratch_folder(spark)],
    )
    return name


def create_if_absent(
    spark: SparkSession, table: str, schema: str, partition_by: Sequence[str] = ()
) -> None:
    """Create a table if it does not exist, recovering any data a previous run left in its folder."""
    if spark.catalog.tableExists(table):
        return
    folder = _get_table_folder(spark, table)
    if not _register_if_published(spark, table, folder):
        fields = StructType.fromDDL(schema)
        layout = TableLayout(
            [(f.name, f.dataType.simpleString()) for f in fields], partition_by
        )
        _create(spark, table, layout, folder)
        if partition_by and folder.child_names():
            spark.catalog.recoverPartitions(table)
        _mark_published(folder, layout)


def require_table(spark: SparkSession, table: str) -> None:
    """Raise ``MissingTableError`` if the table does not exist."""
    if not spark.catalog.tableExists(table):
        raise MissingTableError(f"table {table} does not exist")


def read(
    spark: SparkSession,
    table: str,
    *,
    since: date | None = None,
    where: Column | None = None,
) -> DataFrame:
    """Read a table, lower-casing column names and dropping derived partition columns.

    ``since`` is an inclusive lower bound on ``date`` and prunes earlier month partitions. ``where``
    may reference partition columns.
    """
    require_table(spark, table)
    # Another session, such as that of a running stream, may have written since the last read.
    spark.catalog.refreshTable(table)
    rows = spark.table(table)
    column_names = [name.lower() for name in rows.columns]
    rows = rows.toDF(*column_names)
    if since is not None:
        rows = rows.filter(F.col("date") >= F.lit(since))
        if (month_column := month_partition("date")) in column_names:
            rows = rows.filter(
                F.col(month_column)
                >= derive(month_column, f"DATE '{since.isoformat()}'")
            )
    if where is not None:
        rows = rows.filter(where)
    return rows.drop(*filter(source_of, column_names))


def filter_new_rows(rows: DataFrame, table: str, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys are not yet in the table. Only its key columns are read."""
    return rows.join(read(rows.sparkSession, table), list(keys), "left_anti")


def prepare_for_sink(rows: DataFrame) -> DataFrame:
    """Upper-case the column names and format dates as ``yyyy-MM-dd``, as bulk loaders expect."""
    date_columns = [
        field.name for field in rows.schema if isinstance(field.dataType, DateType)
    ]
    with_string_dates = rows.withColumns(
        {name: F.col(name).cast("string") for name in date_columns}
    )
    return with_string_dates.toDF(*(name.upper() for name in rows.columns))


def align_and_rebalance(rows: DataFrame, table: str) -> DataFrame:
    """Align rows to the table's schema by column name and repartition them for its file layout."""
    return _align_and_rebalance(rows, table, TableLayout.of(rows.sparkSession, table))


def append(rows: DataFrame, table: str) -> int:
    """Append rows to an existing table, matching columns by name. Return the number written."""
    require_table(rows.sparkSession, table)
    return _insert(align_and_rebalance(rows, table), table)


def append_without_shuffle(rows: DataFrame, table: str) -> int:
    """Like :func:`append`, but without a shuffle. Use when each task writes to few partitions."""
    spark = rows.sparkSession
    require_table(spark, table)
    with concurrent_partition_writes(spark):
        return _insert(_align_columns(rows, table, TableLayout.of(spark, table)), table)


def stage(
    rows: DataFrame,
    table: str,
    bucket_by: Sequence[str] = (),
    partition_by: Sequence[str] = (),
    n_buckets: int = 0,
) -> StagedTable:
    """Write the next version of ``table`` to a staging table without affecting readers.

    The new version has the schema of ``rows`` and inherits the table's bucket and partition columns
    unless others are given. Bucketing avoids shuffles in downstream windows and aggregations. If
    ``n_buckets`` is not set, the bucket count is computed from the data size.
    """
    spark = rows.sparkSession
    if not (bucket_by or partition_by) and spark.catalog.tableExists(table):
        current_layout = TableLayout.of(spark, table)
        bucket_by = current_layout.bucket_by
        partition_by = current_layout.partition_by
    staging_table = _generate_version_name(table)
    with ExitStack() as stack:
        if bucket_by and not n_buckets:
            stack.enter_context(cached(rows))
            n_buckets = compute_bucket_count(spark, size_in_bytes(rows))
        layout = TableLayout(rows.dtypes, partition_by, bucket_by, n_buckets)
        _create(spark, staging_table, layout, _get_table_folder(spark, staging_table))
        try:
            return StagedTable(
                table,
                staging_table,
                layout,
                _insert(_align_and_rebalance(rows, table, layout), staging_table),
            )
        except Exception:
            _unregister(spark, staging_table)
            raise


def compute_bucket_count(spark: SparkSession, n_bytes: int) -> int:
    """Return a bucket count that keeps buckets within ``MAX_BUCKET_BYTES``, up to Spark's limit."""
    parallelism = min(get_task_slots(spark), n_bytes // MIN_BUCKET_BYTES)
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    return min(max(1, parallelism, math.ceil(n_bytes / MAX_BUCKET_BYTES)), max_buckets)


def publish(spark: SparkSession, staged: StagedTable) -> None:
    """Replace the target table with the staged version.

    The table is missing between two catalog calls; if a job fails there, :func:`recover_table`
    restores the new version. A managed table is renamed, since dropping it would delete its files.
    """
    target = staged.target
    _mark_published(_get_table_folder(spark, staged.name), staged.layout)
    if spark.catalog.tableExists(target):
        if spark.catalog.getTable(target).tableType == "EXTERNAL":
            _unregister(spark, target)
        else:
            _rename_to_backup(spark, target)
    _rename(spark, staged.name, target)


def discard(spark: SparkSession, staged: StagedTable) -> None:
    """Drop the staging table from the catalog, leaving its target unchanged."""
    _unregister(spark, staged.name)


def replace(
    rows: DataFrame,
    table: str,
    bucket_by: Sequence[str] = (),
    partition_by: Sequence[str] = (),
) -> int:
    """Overwrite a table with ``rows``, which may be derived from it. Return the row count."""
    staged = stage(rows, table, bucket_by, partition_by)
    publish(rows.sparkSession, staged)
    return staged.n_rows


def truncate(spark: SparkSession, table: str) -> None:
    """Remove all rows from an existing table, preserving its schema."""
    replace(read(spark, table).limit(0), table)


def recover_table(spark: SparkSession, table: str) -> None:
    """Register a table's latest published version if the table is missing from the catalog.

    Without a metastore, Spark's catalog lasts only as long as the application.
    """
    if spark.catalog.tableExists(table):
        return
    for folder in reversed(_list_version_folders(spark, table).values()):
        if _register_if_published(spark, table, folder):
            return


def list_superseded_folders(spark: SparkSession, table: str) -> list[str]:
    """List version folders older than the current one. They can be deleted once no longer read."""
    require_table(spark, table)
    current_version = dict(describe_table(spark, table))["Location"].rpartition("/")[2]
    folders = _list_version_folders(spark, table)
    return [
        str(folders[name])
        for name in folders
        if current_version in folders and name < current_version
    ]


def _align_columns(rows: DataFrame, table: str, layout: TableLayout) -> DataFrame:
    expected_columns = [
        (name, dtype) for name, dtype in layout.columns if not source_of(name)
    ]
    if unmatched := {name.upper() for name in rows.columns} ^ {
        name.upper() for name, _ in expected_columns
    }:
        raise ValueError(
            f"rows and table {table} differ in the columns {sorted(unmatched)}"
        )
    columns = [
        derive(name) if source_of(name) else F.col(quoted(name)).cast(dtype).alias(name)
        for name, dtype in layout.stored_columns()
    ]
    return rows.select(columns)


def _align_and_rebalance(rows: DataFrame, table: str, layout: TableLayout) -> DataFrame:
    aligned = _align_columns(rows, table, layout)
    task_slots = get_task_slots(rows.sparkSession)
    if layout.bucket_by and (layout.n_buckets >= task_slots or not layout.partition_by):
        # One task per bucket. Spark skips this shuffle if the data is already partitioned this way.
        return aligned.repartition(layout.n_buckets, *layout.bucket_by)
    if layout.bucket_by:
        bucket_id = F.pmod(F.hash(*layout.bucket_by), F.lit(layout.n_buckets))
        return aligned.repartition(task_slots, *layout.partition_by, bucket_id)
    # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
    return (
        aligned.hint("rebalance", *layout.partition_by)
        if layout.partition_by
        else aligned
    )


def _insert(aligned: DataFrame, table: str) -> int:
    observation = Observation()
    aligned.observe(observation, F.count("*").alias("n_rows")).write.insertInto(table)
    return observation.get["n_rows"]


def _generate_version_name(table: str) -> str:
    return f"{table}__{datetime.now(UTC):%Y%m%d%H%M%S%f}_{uuid.uuid4().hex[:8]}"


def _mark_published(folder: StoragePath, layout: TableLayout) -> None:
    (folder / PUBLISHED_MARKER).create_file(json.dumps(dataclasses.asdict(layout)))


def _register_if_published(
    spark: SparkSession, table: str, folder: StoragePath
) -> bool:
    """Register a folder as a table if it has been published. Return whether it was registered."""
    marker = folder / PUBLISHED_MARKER
    if not (marker.exists() and (layout_json := marker.read_text())):
        return False
    metadata = json.loads(layout_json)
    layout = TableLayout(
        *(metadata[field.name] for field in dataclasses.fields(TableLayout))
    )
    _create(spark, table, layout, folder)
    if layout.partition_by:
        spark.catalog.recoverPartitions(table)
    return True


def _resolve_table_location(spark: SparkSession, table: str) -> tuple[StoragePath, str]:
    """Return a table's database folder and its unqualified name."""
    database, _, short_name = table.rpartition(".")
    location = spark.catalog.getDatabase(
        database or spark.catalog.currentDatabase()
    ).locationUri
    return StoragePath(spark, location), short_name.lower()


def _get_table_folder(spark: SparkSession, table: str) -> StoragePath:
    database_folder, short_name = _resolve_table_location(spark, table)
    return database_folder / short_name


def _list_version_folders(spark: SparkSession, table: str) -> dict[str, StoragePath]:
    """Return all version folders staged for a table, keyed by name, oldest first."""
    database_folder, short_name = _resolve_table_location(spark, table)
    version_pattern = re.compile(re.escape(short_name) + _VERSION_SUFFIX)
    return {
        name: database_folder / name
        for name in database_folder.child_names()
        if version_pattern.fullmatch(name)
    }


def _create(
    spark: SparkSession, table: str, layout: TableLayout, folder: StoragePath
) -> None:
    folder.make_folder()
    storage_clause = "OPTIONS (compression 'zstd') LOCATION ?"
    statement = f"CREATE TABLE {quote_table_name(table)} {layout.declaration()} {storage_clause}"
    spark.sql(statement, args=[str(folder)])


def _unregister(spark: SparkSession, table: str) -> None:
    # A table with an explicit location is external, so dropping it does not delete its files.
    spark.sql(f"DROP TABLE {quote_table_name(table)}")


def _rename_to_backup(spark: SparkSession, managed_table: str) -> None:
    backup_table = _generate_version_name(f"{managed_table}_replaced")
    _rename(spark, managed_table, backup_table)
    if TableLayout.of(spark, backup_table).partition_by:
        spark.sql(f"REPAIR TABLE {quote_table_name(backup_table)} SYNC PARTITIONS")


def _rename(spark: SparkSession, table: str, new_name: str) -> None:
    spark.sql(
        f"ALTER TABLE {quote_table_name(table)} RENAME TO {quote_table_name(new_name)}"
    )
