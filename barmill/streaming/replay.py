"""Replay a stored table through a streaming job for backfills or testing."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from barmill.runtime import (
    ROWS_PER_TASK,
    create_scratch_folder,
    row_limited_splits,
    repartition_small_scan,
    concurrent_partition_writes,
)
from barmill.sources.storage import StoragePath

DELIVERIES = 3
ROWS_PER_FILE = ROWS_PER_TASK // 2

StreamingJob = Callable[[DataFrame], DataStreamWriter]


def run_available(writer: DataStreamWriter, checkpoint_location: str) -> None:
    """Resume a query from its checkpoint, process all available data, and stop."""
    query = (
        writer.option("checkpointLocation", checkpoint_location)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def replay(rows: DataFrame, job: StreamingJob, delivery: Column | None = None) -> None:
    """Replay rows through a file source in order of ``delivery`` number (random by default).

    The job stops after each delivery and resumes from its checkpoint for the next, as it would when
    run periodically by a scheduler.
    """
    spark = rows.sparkSession
    work_folder, source_folder = (
        StoragePath(spark, create_scratch_folder(spark)) for _ in range(2)
    )
    staging_folder = work_folder / "waiting"
    delivery = assign_random_deliveries() if delivery is None else delivery
    with_delivery = repartition_small_scan(
        rows.withColumn("delivery", delivery), rows.columns[0]
    )
    writer = with_delivery.write.partitionBy("delivery").option(
        "maxRecordsPerFile", ROWS_PER_FILE
    )
    with concurrent_partition_writes(spark):
        writer.parquet(str(staging_folder))

    def resume_job(n_new_rows: int) -> None:
        reader = spark.readStream.schema(rows.schema).option(
            "recursiveFileLookup", True
        )
        with row_limited_splits(spark, n_new_rows):
            run_available(
                job(reader.parquet(str(source_folder))), str(work_folder / "progress")
            )

    delivery_numbers = [
        name.partition("=")[2] for name in staging_folder.child_names() if "=" in name
    ]
    for number in sorted(delivery_numbers, key=int):
        (staging_folder / f"delivery={number}").move_to(source_folder / number)
        resume_job(
            spark.read.schema(rows.schema).parquet(str(source_folder / number)).count()
        )
    if not delivery_numbers:
        # Run once on empty input so that the job still creates its tables.
        resume_job(0)


def assign_random_deliveries(n_deliveries: int = DELIVERIES) -> Column:
    """Assign pseudo-random delivery numbers to rows read from Parquet, ignoring event time.

    This simulates late data and spreads duplicates across deliveries. The assignment hashes the
    file name and row index, so it is deterministic across task retries.
    """
    return F.pmod(
        F.xxhash64("_metadata.file_name", "_metadata.row_index"), F.lit(n_deliveries)
    )


def assign_deliveries_by_date(
    rows: DataFrame, n_deliveries: int = DELIVERIES
) -> Column:
    """Assign delivery numbers in ``date`` order, with roughly equal row counts per delivery."""
    quantiles = [i / n_deliveries for i in range(1, n_deliveries)]
    boundaries = rows.agg(F.percentile_approx("date", quantiles, 100)).first()[0] or []
    return sum(
        ((F.col("date") > F.lit(boundary)).cast("int") for boundary in boundaries),
        F.lit(0),
    )
