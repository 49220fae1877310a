"""Queries that clean the latest snapshot, run individual cleaning steps and audit dropped rows."""

from pyspark.sql import DataFrame, SparkSession

from barmill.functions import rules
from barmill.jobs.quarantine import quarantine_lines
from barmill.jobs.rebuild import clean_and_report
from barmill.operators import cleaning, quality
from barmill.operators.metrics import with_metrics
from barmill.plans.inputs import (
    read_archived_lines,
    repartition_for_parsing,
    read_latest_lines,
    read_latest_prices,
)
from barmill.runtime import checkpoint, finer_splits
from barmill.schemas import (
    ACTION_COLUMNS,
    BAR_KEY,
    BRONZE_COLUMNS,
    GOLD_COLUMNS,
    SILVER_COLUMNS,
)
from barmill.sources import warehouse
from barmill.sources.archive import list_latest_snapshot_names


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Silver table from the latest snapshot and log how many lines each step dropped."""
    table = f"{warehouse.create_scratch_database(spark)}.silver_prices"
    with finer_splits(spark):
        lines = repartition_for_parsing(read_latest_lines(spark, data_dir))
        clean_and_report(lines, save=lambda prices: warehouse.replace(prices, table))
    return warehouse.read(spark, table)


def filter_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot's Silver rows with the negative volume filter enabled."""
    return cleaning.clean(read_latest_lines(spark, data_dir), drop_negative_volume=True)


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived line's UTC date, ingestion time, integer volume and any cast error."""
    typed = cleaning.cast_columns(
        repartition_for_parsing(read_archived_lines(spark, data_dir))
    )
    return typed.select("line_id", "date", "ingested_at", "volume", "fault")


def dedup_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the latest snapshot by ticker and date, keeping the last line and line count."""
    typed = cleaning.fail_on_malformed(
        cleaning.cast_columns(read_latest_lines(spark, data_dir))
    )
    return cleaning.keep_last(typed.select(*BAR_KEY, "line_id", "close", "volume"))


def drop_critical_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived lines that have a ticker, a date, all four prices and a volume."""
    return read_archived_lines(spark, data_dir).filter(~rules.is_incomplete())


def fill_corporate_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived line's dividends and splits, filling missing values with 0."""
    filled = cleaning.fill_corporate_actions(read_archived_lines(spark, data_dir))
    return filled.select("line_id", *ACTION_COLUMNS)


def filter_positive_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete archived lines whose OHLC prices are all positive."""
    return drop_critical_nulls(spark, data_dir).filter(~rules.has_nonpositive_price())


def filter_high_low(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete archived lines whose high is not below their low."""
    return drop_critical_nulls(spark, data_dir).filter(~rules.has_high_below_low())


def quality_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines dropped by each cleaning step and those that reach Silver, per snapshot."""
    return quality.cleaning_funnel(
        repartition_for_parsing(read_archived_lines(spark, data_dir))
    )


def bar_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split archived lines into accepted and quarantine tables, and return the quarantined rows."""
    database = warehouse.create_scratch_database(spark)
    quarantine_table = f"{database}.quarantined_lines"
    lines = repartition_for_parsing(read_archived_lines(spark, data_dir))
    quarantine_lines(lines, f"{database}.accepted_lines", quarantine_table)
    return warehouse.read(spark, quarantine_table).select(
        "line_id", "blob_name", *BAR_KEY, "reasons"
    )


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report conflicting duplicates in the latest snapshot and the bars lost because of them."""
    lines = read_archived_lines(spark, data_dir)
    latest_lines = lines.filter(
        lines.blob_name.isin(list_latest_snapshot_names(lines, 1))
    )
    with finer_splits(spark):
        return checkpoint(
            quality.duplicate_conflicts(repartition_for_parsing(latest_lines))
        )


def layer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the latest snapshot's row counts, column types and missing values in each layer."""
    lines = read_latest_lines(spark, data_dir)
    bronze_profile = quality.profile_columns(lines, {"bronze": BRONZE_COLUMNS})
    with finer_splits(spark):
        gold = with_metrics(cleaning.clean(repartition_for_parsing(lines)))
        silver_gold_profile = quality.profile_columns(
            gold, {"silver": SILVER_COLUMNS, "gold": GOLD_COLUMNS}
        )
        return checkpoint(bronze_profile.union(silver_gold_profile))


def rows_per_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the Silver rows per ticker in the latest snapshot."""
    return quality.count_rows_per_ticker(
        {"rows_count": read_latest_prices(spark, data_dir)}
    )
