"""Snapshot naming conventions. Names embed the run time, so they sort chronologically."""

import re
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from barmill.functions.times import as_utc, parse_utc_time

DEFAULT_PREFIX = "raw"
SNAPSHOT_PREFIX = f"{DEFAULT_PREFIX}/"
# A snapshot written by multiple tasks is a folder of part files. The success marker is added once
# all parts are written.
PART_PREFIX = "part-"
SUCCESS_MARKER = "_SUCCESS"


class NoSnapshotError(FileNotFoundError):
    """Raised when there is no snapshot to read."""


def snapshot_name(run_time: datetime, prefix: str = DEFAULT_PREFIX) -> str:
    """The name of the snapshot that a run lands, such as ``raw/2025-06-30_21-30-00.csv``."""
    return f"{prefix}/{as_utc(run_time):%Y-%m-%d_%H-%M-%S}.csv"


def is_snapshot() -> Column:
    """Return true if ``blob_name`` starts with the snapshot prefix."""
    return F.col("blob_name").startswith(SNAPSHOT_PREFIX)


def snapshot_time(name: Column, prefix: str = DEFAULT_PREFIX) -> Column:
    """Parse the run time from a snapshot name, or return null if it has no valid timestamp."""
    name_pattern = (
        rf"^{re.escape(prefix)}/(\d{{4}}-\d\d-\d\d)_(\d\d)-(\d\d)-(\d\d)\.csv\z"
    )
    time_text = F.regexp_replace(name, name_pattern, "$1 $2:$3:$4")
    return F.when(name.rlike(name_pattern), parse_utc_time(time_text))
