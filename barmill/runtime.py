"""Cluster runtime utilities: shared scratch storage, checkpointing and parallelism tuning."""

import math
import sys
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession

from barmill.sources.storage import StoragePath

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SPLITS_PER_CORE = 8
ROWS_PER_TASK = 1_000_000
MAX_OPEN_FILES = 8
_MIN_SPLITS_SETTING = "spark.sql.files.minPartitionNum"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured folder that all executors can access.

    Only a local session may leave it unset. In that case, a per-application folder is created in
    Spark's local directory and deleted when the application exits.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    local_dir = spark.conf.get("spark.local.dir", tempfile.gettempdir()).split(",")[0]
    app_folder = StoragePath(spark, local_dir) / f"barmill-{sc.applicationId}"
    if not app_folder.exists():
        app_folder.make_temporary_folder()
    return str(app_folder)


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder in shared storage that is deleted when the application exits."""
    folder = (
        StoragePath(spark, get_shared_folder(spark)) / f"barmill-{uuid.uuid4().hex}"
    )
    folder.make_temporary_folder()
    return str(folder)


def checkpoint(rows: DataFrame, *, free_shuffles: bool = False) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so that they survive executor loss.

    With ``free_shuffles``, Spark deletes the query's shuffle files as soon as the checkpoint is
    written instead of waiting for garbage collection.
    """
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(rows.sparkSession))
    if free_shuffles:
        # A DataFrame captures this setting when it is created.
        with session_settings(rows.sparkSession, {_SHUFFLE_CLEANUP_SETTING: "true"}):
            rows = rows.select("*")
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within this context. Lost partitions are recomputed from lineage."""
    storage_level = rows.storageLevel
    if storage_level.useMemory or storage_level.useDisk:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings within this context and restore the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which each query's shuffle files are deleted as soon as it completes."""
    return session_settings(spark, {_SHUFFLE_CLEANUP_SETTING: "true"})


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_task_slots(spark: SparkSession) -> int:
    """Return the number of task slots, or the shuffle partition count under dynamic allocation."""
    if spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true":
        return get_shuffle_partitions(spark)
    return spark.sparkContext.defaultParallelism


def repartition_small_scan(df: DataFrame, key: Column | str) -> DataFrame:
    """Repartition a file scan only if it has too few splits to keep the cores busy.

    A few megabytes of compressed data form a single split but can hold a million lines to parse.
    """
    task_slots = get_task_slots(df.sparkSession)
    return (
        df.repartition(task_slots, key)
        if 2 * df.rdd.getNumPartitions() < task_slots
        else df
    )


def finer_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context with smaller splits for selective reads, such as one archived snapshot.

    Spark divides a table of a few gigabytes into one split per core before it prunes row groups,
    which can leave all the work to one or two tasks. Larger tables already have many splits and
    are not affected.
    """
    splits = spark.conf.get(_MIN_SPLITS_SETTING, None) or str(
        SPLITS_PER_CORE * get_task_slots(spark)
    )
    return session_settings(spark, {_MIN_SPLITS_SETTING: splits})


def row_limited_splits(
    spark: SparkSession, n_rows: int
) -> AbstractContextManager[None]:
    """Return a context that limits a scan of ``n_rows`` to about ``ROWS_PER_TASK`` rows per task.

    Spark sizes splits by bytes on disk, so a split of compressed files can hold more rows than a
    task can sort in memory.
    """
    default_splits = int(
        spark.conf.get(_MIN_SPLITS_SETTING, None) or get_task_slots(spark)
    )
    splits = max(default_splits, math.ceil(n_rows / ROWS_PER_TASK))
    return session_settings(spark, {_MIN_SPLITS_SETTING: str(splits)})


@contextmanager
def tasks_for_rows(spark: SparkSession, n_rows: int) -> Iterator[None]:
    """Apply :func:`row_limited_splits` and raise the shuffle partition count if it is too low.

    Adaptive execution coalesces small partitions but never splits those of an aggregate or a sort.
    """
    n_partitions = max(get_shuffle_partitions(spark), math.ceil(n_rows / ROWS_PER_TASK))
    shuffle_settings = {"spark.sql.shuffle.partitions": str(n_partitions)}
    with row_limited_splits(spark, n_rows), session_settings(spark, shuffle_settings):
        yield


def deterministic_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which file splits stay the same even if the executor count changes."""
    return row_limited_splits(spark, 0)


def concurrent_partition_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which tasks write to several partitions concurrently to avoid a sort."""
    return session_settings(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": str(MAX_OPEN_FILES)}
    )


def pickle_modules_by_value(*module_names: str) -> None:
    """Serialize these modules' functions into the tasks that use them.

    Executors then need numpy, pandas and pyarrow, but do not need this package installed.
    """
    for name in module_names:
        cloudpickle.register_pickle_by_value(sys.modules[name])
