"""Change detection across snapshots: corrections, late-arriving bars and ticker coverage.

Each function takes the lines of several snapshots and ignores malformed ones. Lines are
deduplicated first, so later windows hold at most one row per run and calendar day.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barmill.functions.snapshots import snapshot_time
from barmill.functions.times import is_outage_active, utc_day
from barmill.operators import cleaning
from barmill.operators.joins import broadcast_if_small, salted_join
from barmill.operators.metrics import compute_latest_metrics, trend_signal
from barmill.runtime import checkpoint
from barmill.schemas import BAR_KEY, NUMBER_COLUMNS, SILVER_COLUMNS

# Order lines across snapshots by file (oldest first), then by position within the file.
ARCHIVE_ORDER = ("blob_name", "line_id")


def clean_each_snapshot(lines: DataFrame) -> DataFrame:
    """Clean each snapshot independently and return its Silver rows with their ``blob_name``."""
    return cleaning.clean(lines, ["blob_name"], skip_malformed=True)


def snapshot_diff(
    lines: DataFrame, new_blob: str | None = None, old_blob: str | None = None
) -> DataFrame:
    """Return the bars ``added``, ``changed``, ``expired`` or ``removed`` between two snapshots.

    A bar has expired if it predates the ticker's first day in the newer snapshot, meaning it only
    aged out of the lookback window. An unspecified snapshot is treated as empty.
    """
    blob_name = F.col("blob_name")
    bar = F.struct(*NUMBER_COLUMNS)
    old, new = F.col("old"), F.col("new")
    silver = clean_each_snapshot(
        lines.filter(blob_name.isin([blob for blob in (new_blob, old_blob) if blob]))
    )
    first_new_day = F.min(F.when(new.isNotNull(), F.col("date"))).over(
        Window.partitionBy("ticker")
    )
    change_type = (
        F.when(old.isNull(), "added")
        .when(new.isNull() & (F.col("date") < first_new_day), "expired")
        .when(new.isNull(), "removed")
        .when(old != new, "changed")
    )
    return (
        silver.repartition("ticker")
        .groupBy(*BAR_KEY)
        .agg(
            F.max(F.when(blob_name != F.lit(new_blob), bar)).alias("old"),
            F.max(F.when(blob_name == F.lit(new_blob), bar)).alias("new"),
        )
        .select(
            *BAR_KEY,
            change_type.alias("change"),
            old.close.alias("old_close"),
            new.close.alias("new_close"),
            old.volume.alias("old_volume"),
            new.volume.alias("new_volume"),
        )
        .filter(F.isnotnull("change"))
    )


def get_latest_valid_bars(lines: DataFrame) -> DataFrame:
    """Return the latest valid bar per ticker and day across snapshots, with its ``blob_name``.

    Unlike in the daily job, a later invalid line does not supersede an earlier valid one.
    """
    valid = cleaning.filter_valid_lines(lines).select(*SILVER_COLUMNS, *ARCHIVE_ORDER)
    latest_bars = cleaning.keep_last(valid, order=ARCHIVE_ORDER)
    return cleaning.fill_corporate_actions(latest_bars).select(
        *SILVER_COLUMNS, "blob_name"
    )


def bar_versions(lines: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each bar's close and volume across snapshots.

    A snapshot that lacks the bar neither ends nor starts a version.
    """
    bar_window = Window.partitionBy(*BAR_KEY)
    ordered_window = bar_window.orderBy("blob_name")
    tracked_values = F.struct("close", "volume")
    occurrences = clean_each_snapshot(lines).select(
        *BAR_KEY,
        "blob_name",
        "close",
        "volume",
        F.row_number().over(ordered_window).alias("sighting"),
        F.count("*").over(bar_window).alias("n_sightings"),
        tracked_values.eqNullSafe(F.lag(tracked_values).over(ordered_window)).alias(
            "is_repeat"
        ),
    )
    next_start = F.coalesce(
        F.lead("sighting").over(ordered_window), F.col("n_sightings") + 1
    )
    valid_to = F.lead("blob_name").over(ordered_window)
    return occurrences.filter(~F.col("is_repeat")).select(
        *BAR_KEY,
        F.row_number().over(ordered_window).alias("version"),
        "close",
        "volume",
        F.col("blob_name").alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
        (next_start - F.col("sighting")).cast("int").alias("n_snapshots"),
    )


def replay_reports(lines: DataFrame) -> DataFrame:
    """Recompute each ticker's latest metrics and trend as of each run."""
    n_rows = F.count("*").over(Window.partitionBy("blob_name", "ticker"))
    latest_metrics = compute_latest_metrics(
        clean_each_snapshot(lines).withColumn("n_rows", n_rows), ["blob_name"]
    )
    prev_trend = F.lag("trend").over(Window.partitionBy("ticker").orderBy("blob_name"))
    metric_cols = ("n_rows", "date", "close", "ma_7", "ma_30", "volatility_30")
    return latest_metrics.select(
        "blob_name", "ticker", *metric_cols, trend_signal().alias("trend")
    ).withColumn("trend_changed", F.col("trend") != prev_trend)


def detect_coverage_changes(lines: DataFrame, outages: DataFrame) -> DataFrame:
    """Detect tickers that are ``new``, ``vanished`` or ``returned`` in each snapshot.

    All lines count towards presence, including malformed ones. ``in_outage`` indicates whether the
    provider was down for the ticker when the snapshot was taken.
    """
    keys = ["blob_name", "ticker"]
    presence = checkpoint(lines.groupBy(*keys).agg(F.count("*").alias("n_lines")))
    changes = checkpoint(_detect_presence_changes(presence))
    outage_matches = (
        salted_join(outages, changes, ["ticker"], spread_by=["starts_at", "ends_at"])
        .filter(is_outage_active(snapshot_time(F.col("blob_name"))))
        .select(*keys, F.lit(True).alias("in_outage"))
        .distinct()
    )
    return changes.join(outage_matches, keys, "left").fillna({"in_outage": False})


def late_bars(lines: DataFrame) -> DataFrame:
    """Find late-arriving bars: those missing within a ticker's date range in earlier snapshots."""
    days = (
        cleaning.filter_keyed_lines(lines)
        .select("ticker", "blob_name", "date")
        .distinct()
    )
    by_ticker = days.repartition("ticker")
    first_seen = by_ticker.groupBy(*BAR_KEY).agg(F.min("blob_name").alias("first_blob"))
    date_ranges = by_ticker.groupBy("ticker", "blob_name").agg(
        F.min("date").alias("first_day"), F.max("date").alias("last_day")
    )
    is_missed = (
        (F.col("blob_name") < F.col("first_blob"))
        & (F.col("first_day") < F.col("date"))
        & (F.col("date") < F.col("last_day"))
    )
    return (
        first_seen.join(date_ranges, "ticker")
        .filter(is_missed)
        .groupBy(*BAR_KEY, "first_blob")
        .agg(F.count("*").cast("int").alias("n_missed"))
        .withColumn(
            "delay_days",
            F.datediff(utc_day(snapshot_time(F.col("first_blob"))), "date"),
        )
    )


def _detect_presence_changes(presence: DataFrame) -> DataFrame:
    """Detect changes by comparing a ticker's previous and next snapshots with the archive's."""
    # An unpartitioned window is safe here: there is one row per run, regardless of run size.
    run_window = Window.orderBy("blob_name")
    runs = (
        presence.select("blob_name")
        .distinct()
        .withColumn("run_before", F.lag("blob_name").over(run_window))
        .withColumn("run_after", F.lead("blob_name").over(run_window))
    )
    ticker_window = Window.partitionBy("ticker").orderBy("blob_name")
    ticker_runs = (
        presence.filter(F.isnotnull("ticker"))
        .join(broadcast_if_small(runs), "blob_name")
        .withColumn("seen_before", F.lag("blob_name").over(ticker_window))
        .withColumn("seen_after", F.lead("blob_name").over(ticker_window))
    )
    addition = F.when(
        ~F.col("run_before").eqNullSafe(F.col("seen_before")),
        F.when(F.isnull("seen_before"), "new").otherwise("returned"),
    )
    removal = F.when(~F.col("run_after").eqNullSafe(F.col("seen_after")), "vanished")
    events = F.array(
        F.struct("blob_name", addition.alias("change")),
        F.struct(F.col("run_after").alias("blob_name"), removal.alias("change")),
    )
    changes = ticker_runs.select("ticker", "n_lines", F.inline(events)).filter(
        F.isnotnull("change")
    )
    return changes.select("blob_name", "ticker", "change", "n_lines")
