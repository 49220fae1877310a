"""Compare and merge a stored Silver table with the Silver rows of a new snapshot."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barmill.operators.joins import broadcast_if_small
from barmill.schemas import BAR_KEY, NUMBER_COLUMNS, PRICE_COLUMNS, SILVER_COLUMNS

# Relative tolerance for comparing closes. Smaller differences are treated as rounding error.
RESTATEMENT_TOLERANCE = 1e-6


def filter_incremental_rows(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Keep incoming rows for new tickers or dated after their ticker's latest stored date."""
    return (
        incoming.join(_get_latest_dates(stored), "ticker", "left")
        .filter(F.isnull("last_day") | (F.col("date") > F.col("last_day")))
        .select(*incoming.columns)
    )


def with_merge_action(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Label each incoming row with an ``action``: ``inserted``, ``updated`` or ``unchanged``.

    A row that differs only in ``ingested_at`` is unchanged.
    """
    values = F.struct(*NUMBER_COLUMNS)
    old_values = F.col("old")
    action = (
        F.when(old_values.isNull(), "inserted")
        .when(old_values == values, "unchanged")
        .otherwise("updated")
    )
    joined = incoming.join(
        stored.select(*BAR_KEY, values.alias("old")), list(BAR_KEY), "left"
    )
    return joined.select(*SILVER_COLUMNS, action.alias("action"))


def mark_upserted(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the upserted close and volume for each key, flagging incoming rows as ``touched``."""
    old, new = (
        df.select(*BAR_KEY, "close", "volume", F.lit(is_new).alias("touched"))
        for df, is_new in ((stored, False), (incoming, True))
    )
    latest_values = (
        F.max_by(name, "touched").alias(name) for name in ("close", "volume", "touched")
    )
    # Union and repartition by ticker so the upsert shares the shuffle that the metrics need anyway.
    return old.union(new).repartition("ticker").groupBy(*BAR_KEY).agg(*latest_values)


def detect_restatements(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Classify each ticker's stored closes as ``unchanged``, ``corrected`` or ``restated``.

    A ticker is restated if its close differs on most overlapping dates. Appending new rows to its
    stored history would then introduce a spurious price move.
    """
    ratio = F.col("close") / F.col("old_close")
    changed_date = F.when(F.abs(ratio - 1) > RESTATEMENT_TOLERANCE, F.col("date"))
    classification = (
        F.when(F.col("n_changed") == 0, "unchanged")
        .when(F.col("n_changed") * 2 > F.col("n_common"), "restated")
        .otherwise("corrected")
    )
    return (
        incoming.join(
            stored.select(*BAR_KEY, F.col("close").alias("old_close")), list(BAR_KEY)
        )
        .groupBy("ticker")
        .agg(
            F.count("*").alias("n_common"),
            F.count(changed_date).alias("n_changed"),
            F.median(ratio).alias("median_ratio"),
            F.min(changed_date).alias("first_changed"),
            F.max(changed_date).alias("last_changed"),
        )
        .withColumn("verdict", classification)
    )


def adjust_for_splits(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Adjust stored rows for stock splits that occurred after their ticker's latest stored date."""
    factors = (
        incoming.filter(F.col("stock_splits") > 0)
        .join(_get_latest_dates(stored), "ticker")
        .filter(F.col("date") > F.col("last_day"))
        .groupBy("ticker")
        .agg(F.product("stock_splits").alias("factor"))
    )
    factor = F.coalesce("factor", F.lit(1.0))
    return stored.join(broadcast_if_small(factors), "ticker", "left").select(
        *BAR_KEY,
        factor.alias("factor"),
        *((F.col(name) / factor).alias(name) for name in PRICE_COLUMNS),
        (F.col("volume") * factor).alias("volume"),
        (F.col("dividends") / factor).alias("dividends"),
    )


def _get_latest_dates(stored: DataFrame) -> DataFrame:
    # The cast supports tables that store dates as strings.
    return stored.groupBy("ticker").agg(
        F.max(F.col("date").cast("date")).alias("last_day")
    )
