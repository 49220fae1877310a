"""Update a catalog table in place by reading and rewriting only the affected partitions.

Spark stages the new partitions and commits them only after all tasks succeed, so a failed update
leaves the table unchanged.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from barmill.runtime import session_settings, get_shuffle_partitions
from barmill.sources import warehouse
from barmill.sources.partitions import (
    Partition,
    derive,
    build_partition_filter,
    shard_partition,
    source_of,
)
from barmill.sources.table_layout import quote_table_name

_DYNAMIC_PARTITION_OVERWRITE = {"spark.sql.sources.partitionOverwriteMode": "dynamic"}


@dataclass(frozen=True)
class LiveTable:
    """A table and its derived partition columns. An unpartitioned table counts as one partition."""

    name: str
    partition_by: Sequence[str]

    @classmethod
    def of(cls, spark: SparkSession, name: str) -> Self:
        """Look up an existing table in the catalog."""
        warehouse.require_table(spark, name)
        return cls(
            name, [column for column in spark.table(name).columns if source_of(column)]
        )

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        name: str,
        schema: str,
        *,
        period: str | None = None,
        shard_by: str | None = None,
        shards: int = 0,
    ) -> Self:
        """Create the table if it does not exist. An existing table keeps its layout.

        ``shards`` defaults to the session's number of shuffle partitions.
        """
        partition_by = [period] if period else []
        if shard_by:
            partition_by.append(
                shard_partition(shard_by, shards or get_shuffle_partitions(spark))
            )
        warehouse.create_if_absent(spark, name, schema, partition_by)
        return cls.of(spark, name)

    def partitions_of(self, df: DataFrame) -> list[Partition]:
        """Return the distinct table partitions that the rows of ``df`` belong to."""
        return list(
            map(tuple, df.select(*map(derive, self.partition_by)).distinct().collect())
        )

    def read(self, spark: SparkSession, partitions: Sequence[Partition]) -> DataFrame:
        """Read the given partitions."""
        return warehouse.read(
            spark,
            self.name,
            where=build_partition_filter(self.partition_by, partitions),
        )

    def overwrite(self, partitions: Sequence[Partition], df: DataFrame) -> None:
        """Overwrite the given partitions with ``df``, which may itself read from this table."""
        if not partitions:
            return
        if not self.partition_by:
            warehouse.replace(df, self.name)
            return
        spark = df.sparkSession
        observation = Observation()
        written_partitions = F.collect_set(F.array(*self.partition_by)).alias(
            "partitions"
        )
        observed_df = warehouse.align_and_rebalance(df, self.name).observe(
            observation, written_partitions
        )
        with session_settings(spark, _DYNAMIC_PARTITION_OVERWRITE):
            observed_df.write.insertInto(self.name, overwrite=True)
        # Dynamic overwrite skips partitions that receive no rows, so clear those explicitly.
        for empty_partition in set(partitions) - set(
            map(tuple, observation.get["partitions"])
        ):
            spec = ", ".join(map("{} = {}".format, self.partition_by, empty_partition))
            spark.sql(
                f"INSERT OVERWRITE {quote_table_name(self.name)} PARTITION ({spec}) TABLE {{no_rows}}",
                no_rows=spark.createDataFrame([], self.read(spark, []).schema),
            )

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``df`` on ``keys``, which must determine each row's partition.

        ``df`` is evaluated several times, so cache it first.
        """
        if partitions := self.partitions_of(df):
            existing_df = self.read(df.sparkSession, partitions)
            self.overwrite(
                partitions, null_safe_anti_join(existing_df, df, keys).unionByName(df)
            )

    def append_unseen(self, df: DataFrame, keys: Sequence[str]) -> list[Partition]:
        """Append the rows with new ``keys`` and return the partitions of all input rows.

        ``df`` is evaluated twice.
        """
        if partitions := self.partitions_of(df):
            existing_df = self.read(df.sparkSession, partitions)
            warehouse.append(null_safe_anti_join(df, existing_df, keys), self.name)
        return partitions


def null_safe_anti_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left`` whose keys are not in ``right``, treating nulls as equal."""
    join_key = F.struct(*keys).alias("_key")
    return (
        left.select("*", join_key)
        .join(right.select(join_key), "_key", "left_anti")
        .drop("_key")
    )
