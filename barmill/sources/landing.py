"""The landing folder, which stores timestamped CSV snapshots under a prefix (``raw/`` by default).

A snapshot is either a single CSV file written by an external tool, at any depth, or a folder of CSV
part files with the same header. A folder is only visible once it has a ``_SUCCESS`` marker, so
partial writes are never read. Part files are written with gzip; uncompressed ones can also be read.
"""

import math
import uuid
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import Self

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from barmill.functions.snapshots import (
    SUCCESS_MARKER,
    DEFAULT_PREFIX,
    PART_PREFIX,
    NoSnapshotError,
    snapshot_time,
)
from barmill.runtime import get_task_slots
from barmill.sources import csv_snapshots
from barmill.sources.fields import parse_numbers
from barmill.sources.storage import StoragePath

REPLACED_PREFIX = "replaced"
MIN_LINES_PER_PART = 10_000
MAX_LINES_PER_PART = 1_000_000


class LandingFolder:
    """Reads and writes the snapshots under one folder prefix, on any file system Spark supports."""

    def __init__(self, spark: SparkSession, path: str, prefix: str = DEFAULT_PREFIX):
        self.prefix = prefix.strip("/")
        if {"", ".", "..", REPLACED_PREFIX} & set(self.prefix.split("/")):
            raise ValueError(f"{prefix!r} cannot be the prefix of snapshots")
        self._spark = spark
        self._root = StoragePath(spark, path)

    def under(self, prefix: str) -> Self:
        """Return a landing folder with the same root and a different prefix."""
        return type(self)(self._spark, str(self._root), prefix)

    def location(self, name: str) -> str:
        """Return the fully qualified path of a snapshot."""
        return str(self._root / name)

    def snapshot_names(self) -> list[str]:
        """Return the names of all complete snapshots, oldest first."""
        return sorted(self._complete_names(self.prefix))

    def newest_name(self) -> str:
        """Return the latest complete snapshot's name. Raises ``NoSnapshotError`` if none exists."""
        if not (names := self.snapshot_names()):
            raise NoSnapshotError(
                f"no complete snapshot under {self._root / self.prefix}"
            )
        return names[-1]

    def catalog(self) -> DataFrame:
        """List the complete snapshots with their run time, line count and ``is_latest`` flag."""
        is_latest = F.col("blob_name") == self.newest_name()
        names = self.snapshot_names()
        scans = csv_snapshots.plan_scans(self._spark, self._root, names)
        lines = reduce(
            DataFrame.union, (scan.records().select("blob_name") for scan in scans)
        )
        names_df = self._spark.createDataFrame(
            [(name,) for name in names], "blob_name STRING"
        )
        return names_df.join(
            lines.groupBy("blob_name").count(), "blob_name", "left"
        ).select(
            "blob_name",
            snapshot_time(F.col("blob_name"), self.prefix).alias("snapshot_time"),
            F.zeroifnull("count").alias("n_lines"),
            is_latest.alias("is_latest"),
        )

    def is_complete(self, name: str) -> bool:
        snapshot_path = self._root / name
        return snapshot_path.is_file() or (snapshot_path / SUCCESS_MARKER).exists()

    def write_parts(
        self, lines: DataFrame, name: str, expected_lines: int | None = None
    ) -> int:
        """Write a snapshot and return its line count. It is invisible until :meth:`mark_complete`.

        An existing snapshot with this name, complete or partial, is moved under ``replaced/``. Pass
        ``expected_lines`` so that a medium-sized snapshot still gets one part file per core.
        """
        lines_per_core = (
            math.ceil((expected_lines or 0) / get_task_slots(self._spark))
            or MAX_LINES_PER_PART
        )
        lines_per_part = min(
            max(lines_per_core, MIN_LINES_PER_PART), MAX_LINES_PER_PART
        )
        snapshot_path = self._root / name
        observation = Observation()
        if snapshot_path.exists():
            snapshot_path.move_to(
                self._root / f"{REPLACED_PREFIX}/{name}.{uuid.uuid4().hex}"
            )
        observed_df = lines.observe(observation, F.count("*").alias("n_lines"))
        options = {**csv_snapshots.WRITE_OPTIONS, "maxRecordsPerFile": lines_per_part}
        observed_df.write.options(**options).csv(str(snapshot_path))
        return observation.get["n_lines"]

    def mark_complete(self, name: str) -> None:
        (self._root / name / SUCCESS_MARKER).create_file()

    def read_fields(self, name: str) -> DataFrame:
        """Read a snapshot's Bronze columns as strings, matched by header name, plus ``line_id``.

        Raises ``ValueError`` if the header is missing a column required by Silver.
        """
        return self._fields([name]).drop("blob_name")

    def read(self, name: str) -> DataFrame:
        """Read a snapshot as Bronze records, ready for cleaning."""
        return parse_numbers(self.read_fields(name))

    def read_all(self, names: Sequence[str]) -> DataFrame:
        """Read snapshots as Bronze records with their ``blob_name``, using one scan per header."""
        return parse_numbers(self._fields(names))

    def read_numbered(self, names: Sequence[str]) -> DataFrame:
        """Like :meth:`read_all`, with a sequential, 1-based ``line_id`` in snapshot and line order.

        Call this and save its result within the same ``deterministic_splits`` context.
        """
        scans = csv_snapshots.plan_scans(self._spark, self._root, names)
        return parse_numbers(csv_snapshots.read_fields_with_line_ids(scans))

    def _fields(self, names: Sequence[str]) -> DataFrame:
        scans = csv_snapshots.plan_scans(self._spark, self._root, names)
        return reduce(DataFrame.union, (scan.fields() for scan in scans))

    def _complete_names(self, folder: str) -> Iterator[str]:
        for child, is_file in (self._root / folder).children().items():
            name = f"{folder}/{child}"
            if is_file:
                if child != SUCCESS_MARKER:
                    yield name
            elif (self._root / name / SUCCESS_MARKER).exists():
                yield name
            elif not self._is_half_written(name):
                yield from self._complete_names(name)

    def _is_half_written(self, folder: str) -> bool:
        """Return whether an unmarked folder is a partial write rather than a snapshot's parent."""
        output_prefixes = (PART_PREFIX, "_temporary")
        children = (self._root / folder).child_names()
        return folder.endswith(".csv") or any(
            child.startswith(output_prefixes) for child in children
        )
