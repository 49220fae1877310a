"""Batch and streaming readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession

from barmill.schemas import INPUT_SCHEMAS


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet`` (a file or folder) with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[table]).parquet(
        f"{data_dir}/{table}.parquet"
    )


def read_input_stream(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Stream Parquet files from a folder using the given input table's schema."""
    return spark.readStream.schema(INPUT_SCHEMAS[table]).parquet(folder)
