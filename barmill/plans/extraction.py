"""Queries that extract data from landed CSV files across deployments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barmill.functions.csv_text import parse_header
from barmill.functions.snapshots import is_snapshot
from barmill.jobs.deployments import (
    compact_archive,
    extract_latest_snapshots,
    rebuild_containers,
)
from barmill.jobs.rebuild import Layers
from barmill.operators import deployments
from barmill.runtime import repartition_small_scan
from barmill.sources import warehouse
from barmill.sources.datasets import read_input
from barmill.sources.stored_files import FILE_KEY


def extract_latest_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each deployment's latest snapshot into typed columns, matched by header name."""
    return extract_latest_snapshots(_read_blob_files(spark, data_dir)).lines.drop(
        "capital_gains", "fault"
    )


def containers_without_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deployments that have no landed snapshot to extract."""
    return extract_latest_snapshots(_read_blob_files(spark, data_dir)).without_snapshot


def snapshot_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each deployment's snapshots in name order, with run time, size and a latest flag."""
    return deployments.snapshot_catalog(_read_blob_files(spark, data_dir))


def normalize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized name and header position of each column in every snapshot."""
    exploded_header = F.posexplode(parse_header(F.col("content"))).alias(
        "index", "column_name"
    )
    columns = (
        _read_blob_files(spark, data_dir)
        .filter(is_snapshot())
        .select(*FILE_KEY, exploded_header)
    )
    return columns.select(
        *FILE_KEY, (F.col("index") + 1).alias("ordinal"), "column_name"
    )


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each snapshot's missing Silver columns and schema drift from the previous snapshot."""
    return deployments.detect_schema_drift(_read_blob_files(spark, data_dir))


def snapshot_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each landed snapshot and return its rejection reason, or null if it is loadable."""
    snapshots = _read_blob_files(spark, data_dir).filter(is_snapshot())
    return deployments.validate_files(
        repartition_small_scan(snapshots, "blob_name")
    ).verdicts


def csv_archive_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact all snapshots, regardless of schema, into one columnar table and read it back."""
    table = f"{warehouse.create_scratch_database(spark)}.archive"
    compact_archive(
        repartition_small_scan(_read_blob_files(spark, data_dir), "blob_name"), table
    )
    return warehouse.read(spark, table)


def container_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild Silver and Gold for all deployments at once, and read Gold back."""
    database = warehouse.create_scratch_database(spark)
    layers = Layers.in_database(database)
    rebuild_containers(
        _read_blob_files(spark, data_dir), layers, f"{database}.failed_containers"
    )
    return warehouse.read(spark, layers.gold)


def _read_blob_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "blob_files")
