"""Join helpers for skewed keys, size-checked broadcasts and as-of lookups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from barmill.runtime import checkpoint, get_shuffle_partitions

ROWS_PER_SALT_BUCKET = 50_000
# For high fan-out rows that each join to a ticker's full history, such as watchlist entries.
ENTRIES_PER_SALT_BUCKET = 500
MAX_HOT_KEYS = 10_000
BROADCAST_BYTES = 32 * 2**20
_FIELD_BYTES = 8


def salted_join(
    skewed: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: Sequence[str],
    how: str = "inner",
    rows_per_slice: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Perform an inner or left join, salting the hot keys in ``skewed``.

    A key with more than ``rows_per_slice`` rows is split into salt buckets by the hash of
    ``spread_by``. Only hot-key rows in ``other`` are replicated, once per bucket. Adaptive query
    execution (AQE) cannot handle the skew when ``other`` is an aggregate already partitioned by
    the join key, or when the skew is in the output rather than the input.

    The hot-key list is capped at ``MAX_HOT_KEYS`` hashes, so it is safe to broadcast. A key
    excluded by the cap has less than ``1 / MAX_HOT_KEYS`` of the rows and uses a single bucket.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a salted join is inner or left, not {how}")
    salted, replicated = _salt_join_sides(
        skewed, other, keys, spread_by, rows_per_slice
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def fan_out_join(
    entries: DataFrame,
    histories: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Perform an inner :func:`salted_join` whose output is much larger than its input.

    AQE coalesces partitions by input size, and a broadcast join leaves all replicas of a hot key
    in their original partition. Either would undo the salting, so both sides are repartitioned
    into a fixed number of partitions.
    """
    n_partitions = get_shuffle_partitions(entries.sparkSession)
    salted_keys = [*keys, "_salt"]
    salted, replicated = (
        side.repartition(n_partitions, *salted_keys)
        for side in _salt_join_sides(
            entries, histories, keys, spread_by, ENTRIES_PER_SALT_BUCKET
        )
    )
    return salted.join(replicated, salted_keys).drop("_salt")


def _salt_join_sides(
    skewed: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    rows_per_slice: int,
) -> tuple[DataFrame, DataFrame]:
    if skewed.select(*keys).dtypes != other.select(*keys).dtypes:
        # Equal values of different types hash differently, so their rows would fail to match.
        raise TypeError(f"the keys {list(keys)} must have the same types on both sides")
    key_hash = F.xxhash64(*keys)
    max_buckets = F.lit(get_shuffle_partitions(skewed.sparkSession))
    hot_keys = F.broadcast(
        skewed.groupBy(key_hash.alias("_key"))
        .agg(F.ceil(F.count("*") / rows_per_slice).alias("_slices"))
        .filter(F.col("_slices") > 1)
        .orderBy(F.desc("_slices"), "_key")
        .limit(MAX_HOT_KEYS)
    )
    n_buckets = F.least(F.coalesce("_slices", F.lit(1)), max_buckets)

    def with_bucket_count(df: DataFrame) -> DataFrame:
        return df.withColumn("_key", key_hash).join(hot_keys, "_key", "left")

    salted = with_bucket_count(skewed).withColumn(
        "_salt", F.pmod(F.xxhash64(*spread_by), n_buckets)
    )
    replicated = with_bucket_count(other).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_buckets - 1))
    )
    return salted.drop("_key", "_slices"), replicated.drop("_key", "_slices")


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Checkpoint ``df`` and add a broadcast hint if its size is at most ``max_bytes``.

    Knowing the size before planning avoids shuffling the other side of the join. A larger
    DataFrame falls back to a regular shuffle join.
    """
    checkpointed = checkpoint(df)
    return (
        F.broadcast(checkpointed)
        if size_in_bytes(checkpointed) <= max_bytes
        else checkpointed
    )


def lookup_join(
    skewed: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: Sequence[str],
    how: str = "inner",
    max_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Checkpoint ``lookup``, then use a broadcast join if it fits and a salted join otherwise."""
    checkpointed = checkpoint(lookup)
    if size_in_bytes(checkpointed) <= max_bytes:
        return skewed.join(F.broadcast(checkpointed), list(keys), how)
    return salted_join(skewed, checkpointed, keys, spread_by=spread_by, how=how)


def filter_by_tickers(df: DataFrame, allowed_tickers: DataFrame) -> DataFrame:
    """Keep the rows whose ticker occurs in ``allowed_tickers``."""
    tickers = broadcast_if_small(allowed_tickers.select("ticker").distinct())
    return df.join(tickers, "ticker", "left_semi").select(*df.columns)


def asof_join(probes: DataFrame, series: DataFrame, date_column: str) -> DataFrame:
    """Return the latest strictly earlier ``series`` row per distinct ticker and ``date_column``.

    Probes are unioned with the series and forward-filled. This avoids a range join and limits each
    ticker's window to two rows per calendar day. Probes with no earlier row get nulls.
    """
    value_columns = [name for name in series.columns if name != "ticker"]
    probe_rows = (
        probes.select("ticker", date_column)
        .distinct()
        .withColumn("_is_probe", F.lit(True))
    )
    # Prune rows superseded before the earliest probe date, since they can never match.
    min_probe_date = probes.agg(F.min(date_column)).scalar()
    next_date = F.lead("date").over(Window.partitionBy("ticker").orderBy("date"))
    candidates = series.withColumn("_next", next_date).filter(
        F.isnull("_next") | (F.col("_next") >= min_probe_date)
    )
    series_rows = candidates.select(
        "ticker",
        F.col("date").alias(date_column),
        F.lit(False).alias("_is_probe"),
        F.struct(*value_columns).alias("_row"),
    )
    fill_window = (
        Window.partitionBy("ticker")
        .orderBy(date_column, F.desc("_is_probe"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        series_rows.unionByName(probe_rows, allowMissingColumns=True)
        .withColumn("_row", F.last("_row", ignorenulls=True).over(fill_window))
        .filter("_is_probe")
        .select("ticker", date_column, "_row.*")
    )


def size_in_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of ``df`` in bytes."""
    row_bytes = _estimate_value_bytes(F.struct("*"), df.schema)
    return df.agg(F.zeroifnull(F.sum(row_bytes))).first()[0]


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    base_bytes = F.lit(_FIELD_BYTES).cast("bigint")
    if isinstance(data_type, (StringType, BinaryType)):
        return base_bytes + F.zeroifnull(F.octet_length(value))
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            base_bytes,
        )
    if isinstance(data_type, ArrayType):
        element_type = data_type.elementType
        total = F.aggregate(
            value,
            base_bytes,
            lambda acc, x: acc + _estimate_value_bytes(x, element_type),
        )
        return F.coalesce(total, base_bytes)
    return base_bytes
