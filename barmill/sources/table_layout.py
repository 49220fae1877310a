"""Schema, partitioning and bucketing of catalog tables, and the corresponding DDL."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import SparkSession

Columns = Sequence[tuple[str, str]]


@dataclass(frozen=True)
class TableLayout:
    """A table's layout. ``columns`` holds (name, type) pairs; names are upper-cased in DDL."""

    columns: Columns
    partition_by: Sequence[str] = ()
    bucket_by: Sequence[str] = ()
    n_buckets: int = 0

    @classmethod
    def of(cls, spark: SparkSession, table: str) -> Self:
        description = describe_table(spark, table)
        columns = spark.table(table).dtypes
        description_keys = [key for key, _ in description]
        metadata = dict(description)
        bucket_columns = metadata.get("Bucket Columns", "").strip("[`]")
        return cls(
            columns,
            # DESCRIBE TABLE lists partition columns twice.
            partition_by=[
                name for name, _ in columns if description_keys.count(name) > 1
            ],
            bucket_by=bucket_columns.split("`, `") if bucket_columns else [],
            n_buckets=int(metadata.get("Num Buckets", 0)),
        )

    def stored_columns(self) -> Columns:
        """Return columns in Spark's order, with partition columns (including derived ones) last."""
        dtypes = {name.upper(): dtype for name, dtype in self.columns}
        partition_types = {
            name.upper(): dtypes.get(name.upper(), "int") for name in self.partition_by
        }
        data_columns = [
            (name, dtype)
            for name, dtype in self.columns
            if name.upper() not in partition_types
        ]
        return [*data_columns, *partition_types.items()]

    def declaration(self) -> str:
        """Return the DDL that follows the table name in ``CREATE TABLE``."""
        columns = (
            f"{quoted(name.upper())} {dtype}" for name, dtype in self.stored_columns()
        )
        clauses = [f"({', '.join(columns)}) USING parquet"]
        if self.partition_by:
            clauses.append(f"PARTITIONED BY ({_format_column_list(self.partition_by)})")
        if self.bucket_by:
            clauses.append(f"CLUSTERED BY ({_format_column_list(self.bucket_by)})")
            clauses.append(f"INTO {self.n_buckets} BUCKETS")
        return " ".join(clauses)


def describe_table(spark: SparkSession, table: str) -> list[tuple[str, str]]:
    """Return the output of ``DESCRIBE TABLE EXTENDED`` as (key, value) pairs."""
    description = spark.sql(f"DESCRIBE TABLE EXTENDED {quote_table_name(table)}")
    return [(row.col_name, row.data_type) for row in description.collect()]


def quote_table_name(table: str) -> str:
    """Quote each part of a qualified table name for use in SQL."""
    return ".".join(map(quoted, table.split(".")))


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _format_column_list(names: Sequence[str]) -> str:
    return ", ".join(quoted(name.upper()) for name in names)
