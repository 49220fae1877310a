"""Data quality: validation, rejection reporting, profiling and anomaly checks on cleaned rows."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barmill.functions import rules
from barmill.functions.numeric import is_missing, nan_to_null, percent_change
from barmill.operators import cleaning
from barmill.operators.metrics import series_window
from barmill.operators.series import find_consecutive_runs
from barmill.schemas import BAR_KEY, PRICE_COLUMNS


def cleaning_funnel(lines: DataFrame) -> DataFrame:
    """Count, per file, the lines removed by each cleaning step and the lines that reach Silver.

    ``loadable`` is true if the daily job would not fail on the file.
    """
    typed = cleaning.cast_columns(lines).withColumn("malformed", F.isnotnull("fault"))
    group_keys = ("blob_name", "malformed")
    projected = typed.select(*group_keys, *BAR_KEY, *PRICE_COLUMNS, "volume", "line_id")
    return (
        cleaning.keep_last(projected, group_keys)
        .groupBy("blob_name")
        .agg(*cleaning.removal_count_aggregates(F.col("malformed")))
        .withColumn("loadable", F.col("n_malformed") == 0)
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add parsed time columns and a ``reasons`` column listing each line's validation failures.

    Negative volume and errors reported by the file reader count as failures here. Duplicates
    do not.
    """
    checks = {
        **cleaning.format_error_conditions(),
        "missing_key": rules.has_missing_key(),
        "missing_value": rules.has_missing_value(),
        "nonpositive_price": rules.has_nonpositive_price(),
        "high_below_low": rules.has_high_below_low(),
        "negative_volume": rules.has_negative_volume(),
    }
    reader_errors = [F.col("fault")] if "fault" in lines.columns else []
    violations = (F.when(condition, name) for name, condition in checks.items())
    return cleaning.with_parsed_times(lines).withColumn(
        "reasons", F.concat_ws(",", *reader_errors, *violations)
    )


def get_rejected_lines(validated: DataFrame) -> DataFrame:
    """Return the lines that failed :func:`validate_lines`, with their raw values."""
    return validated.filter(F.col("reasons") != "").drop("day", "fetched_at", "fault")


def get_accepted_lines(validated: DataFrame) -> DataFrame:
    """Return the lines that passed :func:`validate_lines`, cast to Silver types."""
    return cleaning.with_silver_types(validated.filter(F.col("reasons") == "")).drop(
        "reasons", "fault"
    )


def duplicate_conflicts(lines: DataFrame) -> DataFrame:
    """Find the bar keys in a snapshot whose duplicate lines have conflicting prices or volume.

    ``day_lost`` is true if deduplication keeps an invalid last line although another was valid.
    """
    is_valid = rules.is_valid_bar()
    variants = (
        cleaning.filter_keyed_lines(lines)
        .groupBy(
            *BAR_KEY,
            *(nan_to_null(name).alias(name) for name in PRICE_COLUMNS),
            "volume",
        )
        .agg(F.count("*").alias("copies"), F.max("line_id").alias("line_id"))
    )
    return (
        variants.groupBy(*BAR_KEY)
        .agg(
            F.sum("copies").alias("n_lines"),
            F.count("*").alias("n_variants"),
            F.sum(F.when(is_valid, F.col("copies")).otherwise(0)).alias("n_valid"),
            F.max("line_id").alias("last_line_id"),
            (F.bool_or(is_valid) & ~F.max_by(is_valid, "line_id")).alias("day_lost"),
        )
        .filter(F.col("n_variants") > 1)
    )


def profile_columns(
    df: DataFrame, columns_by_layer: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Report the ordinal, data type, row count and null or NaN count for each layer and column.

    ``columns_by_layer`` maps layer names to columns of ``df``. All are profiled in a single pass.
    """
    dtypes = dict(df.dtypes)
    missing_conditions = {
        name: (
            is_missing(name) if dtypes[name] in ("double", "float") else F.isnull(name)
        )
        for columns in columns_by_layer.values()
        for name in columns
    }
    counts = df.agg(
        F.count("*").alias("_n_rows"),
        *(
            F.count_if(condition).alias(name)
            for name, condition in missing_conditions.items()
        ),
    )
    profiles = [
        F.struct(
            F.lit(layer).alias("layer"),
            F.lit(name.lower()).alias("column_name"),
            F.lit(ordinal).alias("ordinal"),
            F.lit(dtypes[name]).alias("data_type"),
            F.col("_n_rows").alias("n_rows"),
            F.col(name).alias("n_missing"),
        )
        for layer, columns in columns_by_layer.items()
        for ordinal, name in enumerate(columns, start=1)
    ]
    return counts.select(F.inline(F.array(*profiles)))


def count_rows_per_ticker(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per ticker (including null), with one count column for each named table."""
    unioned = reduce(
        DataFrame.union,
        (
            df.select("ticker", F.lit(name).alias("_from"))
            for name, df in tables.items()
        ),
    )
    return unioned.groupBy("ticker").agg(
        *(F.count_if(F.col("_from") == name).alias(name) for name in tables)
    )


def append_total_row(counts: DataFrame) -> DataFrame:
    """Add a total row to :func:`count_rows_per_ticker`. ``scope`` is ``ticker`` or ``total``."""
    sums = [F.sum(name).alias(name) for name in counts.columns if name != "ticker"]
    scope = F.when(F.grouping("ticker") == 1, "total").otherwise("ticker")
    return (
        counts.rollup("ticker")
        .agg(scope.alias("scope"), *sums)
        .select("scope", *counts.columns)
    )


def series_gaps(prices: DataFrame, as_of: date, max_gap_days: int = 4) -> DataFrame:
    """Find gaps exceeding ``max_gap_days`` within a series (``hole``) or at its end (``ended``)."""
    window = series_window()
    next_date = F.col("next_date")
    lead_columns = {
        "next_date": F.lead("date").over(window),
        "next": F.lead("close").over(window),
    }
    return (
        prices.withColumns(lead_columns)
        .select(
            *BAR_KEY,
            next_date,
            F.datediff(F.coalesce(next_date, F.lit(as_of)), "date").alias("gap_days"),
            F.when(next_date.isNull(), "ended").otherwise("hole").alias("kind"),
            percent_change(F.col("next"), F.col("close")).alias("jump_pct"),
        )
        .filter(F.col("gap_days") > max_gap_days)
    )


def stale_price_runs(prices: DataFrame, min_rows: int = 3) -> DataFrame:
    """Find runs of at least ``min_rows`` consecutive rows with an identical close."""
    runs = find_consecutive_runs(
        prices, "close", F.count_if(F.col("volume") == 0).alias("n_zero_volume")
    )
    return runs.filter(F.col("n_rows") >= min_rows).select(
        "ticker",
        "start_date",
        "end_date",
        "n_rows",
        "close",
        "n_zero_volume",
        "ongoing",
    )
