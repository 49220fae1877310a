"""Query the archive table, which holds the lines of all landed files, tagged by ``blob_name``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barmill.functions.snapshots import SNAPSHOT_PREFIX, NoSnapshotError, is_snapshot


def filter_snapshot_lines(archive: DataFrame) -> DataFrame:
    """Return the lines of all snapshots, excluding other archived files."""
    return archive.filter(is_snapshot())


def list_latest_snapshot_names(archive: DataFrame, limit: int) -> list[str]:
    """Return up to ``limit`` snapshot names, newest first.

    Only the name column is read. Filtering on the result lets the scan skip all other snapshots.
    """
    names = (
        filter_snapshot_lines(archive)
        .select("blob_name")
        .distinct()
        .orderBy(F.desc("blob_name"))
    )
    return [row.blob_name for row in names.take(limit)]


def get_latest_snapshot(archive: DataFrame) -> DataFrame:
    """Return the lines of the latest snapshot. Raises ``NoSnapshotError`` if there is none."""
    names = list_latest_snapshot_names(archive, 1)
    if not names:
        raise NoSnapshotError(f"the archive has no file under {SNAPSHOT_PREFIX}")
    return archive.filter(F.col("blob_name") == names[0])
