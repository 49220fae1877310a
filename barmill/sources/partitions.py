"""Partition columns derived from a table's data columns.

The column name encodes the transform, so any job can compute its value. These columns exist only
in partition paths: writers need not supply them and ``warehouse.read`` hides them.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Partition = tuple[int, ...]

_DERIVED_COLUMN_PATTERN = re.compile(r"(\w+)__(month|week|shard_of_(\d+))")
_PARTITION_TRANSFORMS = {
    "month": "year({0}) * 100 + month({0})",
    "week": "floor(unix_seconds({0}) / 604800)",
}
_NULL_TIME_PARTITION = -(2**31)


def month_partition(date_column: str) -> str:
    """Return the monthly partition column name. New bars only affect the latest month."""
    return f"{date_column}__month"


def week_partition(timestamp_column: str) -> str:
    """Return the weekly partition column name (weeks since the Unix epoch), used for events."""
    return f"{timestamp_column}__week"


def shard_partition(key: str, n_shards: int) -> str:
    """Return the hash partition column name. More shards make updating a few keys cheaper."""
    return f"{key}__shard_of_{n_shards}"


def source_of(column: str) -> str | None:
    """Return the source column of a derived partition column, or ``None`` for a regular column."""
    match = _DERIVED_COLUMN_PATTERN.fullmatch(column.lower())
    return match and match[1]


def derive(column: str, source: str | None = None) -> Column:
    """Compute a partition column from its source column or from the SQL expression ``source``."""
    source_column, transform, n_shards = _DERIVED_COLUMN_PATTERN.fullmatch(
        column.lower()
    ).groups()
    expr = _PARTITION_TRANSFORMS.get(
        transform, f"pmod(xxhash64({{0}}), {n_shards})"
    ).format(source or source_column)
    return F.expr(f"int(coalesce({expr}, {_NULL_TIME_PARTITION}))").alias(column)


def build_partition_filter(
    columns: Sequence[str], partitions: Sequence[Partition]
) -> Column:
    """Build a predicate that matches exactly these partitions and supports metastore pruning."""
    if not partitions or not columns:
        return F.lit(bool(partitions))
    conditions = [
        f"{column} IN ({', '.join(map(str, set(values)))})"
        for column, values in zip(columns, zip(*partitions))
    ]
    if len(columns) > 1:
        paths = (f"'{'/'.join(map(str, partition))}'" for partition in partitions)
        conditions.append(
            f"concat_ws('/', {', '.join(columns)}) IN ({', '.join(paths)})"
        )
    return F.expr(" AND ".join(conditions))
