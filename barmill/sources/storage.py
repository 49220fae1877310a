"""Path and marker file operations on any file system Spark supports. Not used for table I/O."""

from __future__ import annotations

import re
from contextlib import closing

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class StoragePath:
    """A path in the session's Hadoop file systems: a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        hadoop_path = self._hadoop_class("Path")(path)
        self._system = hadoop_path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self._path = self._system.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, child: str) -> StoragePath:
        return StoragePath(self._spark, f"{self}/{child}")

    def pattern(self) -> str:
        return escape_glob(str(self))

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def children(self) -> dict[str, bool]:
        """Map each direct child's name to whether it is a file. Empty if this folder is missing."""
        statuses = self._system.listStatus(self._path) if self.exists() else []
        return {status.getPath().getName(): status.isFile() for status in statuses}

    def child_names(self) -> list[str]:
        return sorted(self.children())

    def matching(self, glob: str) -> list[str]:
        """Return the paths that match a glob such as ``*/x``, relative to this folder."""
        pattern = self._hadoop_class("Path")(f"{self.pattern()}/{glob}")
        paths = (
            status.getPath().toString()
            for status in self._system.globStatus(pattern) or []
        )
        return [path.removeprefix(f"{self}/") for path in paths]

    def relative_name(self, file_uri: Column) -> Column:
        """Convert a file URI from ``_metadata`` to a path relative to this folder."""
        encoded_path = F.regexp_replace(file_uri, "^[^/]*(//[^/]*)?", "")
        path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
        return F.substr(path, F.lit(len(self._path.toUri().getPath().rstrip("/")) + 2))

    def create_file(self, text: str = "") -> None:
        """Write a small file. Fails if the path already exists."""
        with closing(self._system.create(self._path, False)) as stream:
            stream.write(text.encode())

    def read_text(self) -> str:
        with closing(self._system.open(self._path)) as stream:
            return stream.readAllBytes().decode()

    def move_to(self, target: StoragePath) -> None:
        """Rename this path. Fails if the target already exists."""
        self._system.mkdirs(target._path.getParent())
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def copy_to(self, target: StoragePath) -> None:
        """Copy this file. Fails if the target already exists."""
        copy_args = (self._system, self._path, target._system, target._path)
        self._hadoop_class("FileUtil").copy(
            *copy_args, False, False, self._system.getConf()
        )

    def make_folder(self) -> None:
        """Create this folder and its parents if they do not exist."""
        if not self._system.mkdirs(self._path):
            raise OSError(f"could not create {self}")

    def make_temporary_folder(self) -> None:
        """Create a folder that is deleted on application exit. Fails if the path already exists."""
        if self.exists():
            raise FileExistsError(str(self))
        self.make_folder()
        self._system.deleteOnExit(self._path)

    def _hadoop_class(self, name: str):
        # Resolve the fully qualified name in one JVM call to avoid a slow round trip per segment.
        return getattr(self._spark.sparkContext._jvm, f"org.apache.hadoop.fs.{name}")
