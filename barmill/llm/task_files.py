"""Read and write binary files in shared storage from Spark tasks."""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from barmill.sources.storage import StoragePath

_WRITE_BUFFER_BYTES = 2**20


def create_output_folder(spark: SparkSession, folder: str) -> StoragePath:
    """Create a job's output folder. Raises ``FileExistsError`` if it exists and is not empty."""
    path = StoragePath(spark, folder)
    if path.child_names():
        raise FileExistsError(f"{path} is not empty")
    path.make_folder()
    return path


@contextmanager
def publishing(path: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it to ``path`` on success.

    A failed task leaves only a hidden file, and a task that runs twice produces one output file.
    """
    filesystem, target_path = _resolve_filesystem(path)
    folder, filename = posixpath.split(target_path)
    temp_path = f"{folder}/.{filename}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path, None, _WRITE_BUFFER_BYTES) as stream:
        yield stream
    filesystem.move(temp_path, target_path)


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, resolved_path = _resolve_filesystem(path)
    return filesystem.open_input_file(resolved_path)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow filesystem and path."""
    return FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", path), safe="/:@"))
