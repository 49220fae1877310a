"""Jobs that process stored files from multiple deployments, each identified by its container."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barmill.functions.snapshots import SNAPSHOT_PREFIX, NoSnapshotError, is_snapshot
from barmill.jobs.rebuild import Layers, load_prices
from barmill.operators.deployments import validate_files
from barmill.operators.joins import broadcast_if_small
from barmill.sources import stored_files, warehouse
from barmill.sources.stored_files import FILE_KEY

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExtractionResult:
    """Bronze ``lines`` from the latest snapshots, and the containers that have no snapshot."""

    lines: DataFrame
    without_snapshot: DataFrame


def extract_latest_snapshots(files: DataFrame) -> ExtractionResult:
    """Read each container's latest snapshot from a table of stored files.

    Raises ``NoSnapshotError`` if no container has a snapshot.
    """
    return _extract(files, stored_files.read_lines)


def extract_latest_snapshots_from_folder(
    spark: SparkSession, root: str
) -> ExtractionResult:
    """Like :func:`extract_latest_snapshots`, for a root with one landing folder per container."""
    return _extract(stored_files.list_folder(spark, root), stored_files.read_listed)


def _extract(
    files: DataFrame, read: Callable[[DataFrame], DataFrame]
) -> ExtractionResult:
    latest_names = broadcast_if_small(stored_files.get_latest_snapshot_names(files))
    n_containers, n_with_snapshot = latest_names.agg(
        F.count("*"), F.count("blob_name")
    ).first()
    if n_with_snapshot == 0:
        raise NoSnapshotError(f"no container has a file under {SNAPSHOT_PREFIX}")
    if n_with_snapshot < n_containers:
        log.warning("%d containers have no snapshot", n_containers - n_with_snapshot)
    without_snapshot = latest_names.filter(F.isnull("blob_name")).select("container")
    return ExtractionResult(
        read(stored_files.filter_by_file_keys(files, latest_names)), without_snapshot
    )


def rebuild_containers(files: DataFrame, layers: Layers, failures_table: str) -> int:
    """Overwrite Silver and Gold, keyed by container, from each container's latest snapshot.

    Containers with a missing or invalid snapshot produce no rows and are recorded in
    ``failures_table`` with the reason. Returns the number of failed containers.
    """
    validated = validate_files(stored_files.get_latest_snapshot_files(files))
    load_prices(validated.silver.drop("blob_name"), layers, by=["container"])

    without_snapshot = stored_files.get_latest_snapshot_names(files).filter(
        F.isnull("blob_name")
    )
    failures = validated.verdicts.filter(F.isnotnull("reason")).unionByName(
        without_snapshot.withColumn("reason", F.lit("no_snapshot"))
    )
    n_failed = warehouse.replace(failures, failures_table)
    if n_failed:
        log.warning("%d containers failed; see %s", n_failed, failures_table)
    return n_failed


def compact_archive(files: DataFrame, table: str) -> int:
    """Compact all snapshots into one columnar table and return the number of lines added.

    Snapshots are immutable once landed, so files already in the table are not parsed again.
    """
    spark = files.sparkSession
    snapshots = files.filter(is_snapshot())
    if not spark.catalog.tableExists(table):
        return warehouse.replace(
            stored_files.read_lines(snapshots).drop("fault"), table
        )
    archived = broadcast_if_small(
        warehouse.read(spark, table).select(*FILE_KEY).distinct()
    )
    new_files = snapshots.join(archived, list(FILE_KEY), "left_anti")
    return warehouse.append(stored_files.read_lines(new_files).drop("fault"), table)
