"""Bronze-to-Silver cleaning: cast types, deduplicate, handle nulls and validate.

Lines carry a ``line_id`` of any sortable type that increases with their position in the file.
Functions that take ``by`` clean each group (e.g. a snapshot or a deployment) independently.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampType

from barmill.functions import rules
from barmill.functions.numeric import is_fractional
from barmill.functions.times import (
    parse_any_time,
    parse_bar_time,
    parse_utc_time,
    utc_day,
)
from barmill.schemas import ACTION_COLUMNS, BAR_KEY, SILVER_COLUMNS

_FIXED_WIDTH_TYPES = (NumericType, DateType, TimestampType)


def with_parsed_times(lines: DataFrame, *, lenient: bool = False) -> DataFrame:
    """Add ``day`` (the UTC day of ``date``) and ``fetched_at``. Unparseable values become null.

    Only the formats written by ingestion are accepted, unless ``lenient`` allows other ISO formats.
    """
    parse_date = parse_any_time if lenient else parse_bar_time
    parse_fetch_time = parse_any_time if lenient else parse_utc_time
    parsed = F.struct(
        utc_day(parse_date(F.col("date"))).alias("day"),
        parse_fetch_time(F.col("ingested_at")).alias("fetched_at"),
    )
    # Parsing is the most expensive per-line step. Spark would inline plain columns into every
    # filter that references them; a single-row generator ensures it is evaluated only once.
    return lines.select("*", F.inline(F.array(parsed)))


def format_error_conditions() -> dict[str, Column]:
    """Map each format error name to its condition on the output of :func:`with_parsed_times`."""
    return {
        "bad_date": F.isnotnull("date") & F.isnull("day"),
        "bad_ingested_at": F.isnotnull("ingested_at") & F.isnull("fetched_at"),
        "fractional_volume": is_fractional(F.col("volume")),
    }


def cast_columns(lines: DataFrame, *, lenient_times: bool = False) -> DataFrame:
    """Cast ``date``, ``ingested_at`` and ``volume`` to their Silver types.

    ``fault`` holds the reason a line is malformed and is null otherwise. An existing ``fault`` set
    by the file reader takes precedence.
    """
    errors = [
        F.when(condition, name) for name, condition in format_error_conditions().items()
    ]
    if "fault" in lines.columns:
        errors.insert(0, F.col("fault"))
    parsed = with_parsed_times(lines, lenient=lenient_times)
    return with_silver_types(parsed.withColumn("fault", F.coalesce(*errors)))


def with_silver_types(parsed: DataFrame) -> DataFrame:
    """Replace raw times with those from :func:`with_parsed_times` and cast volume to bigint."""
    volume = F.col("volume")
    typed = {
        "date": F.col("day"),
        "ingested_at": F.col("fetched_at"),
        "volume": F.when(~is_fractional(volume), volume.try_cast("bigint")),
    }
    return parsed.withColumns(typed).drop("day", "fetched_at")


def drop_malformed(typed: DataFrame) -> DataFrame:
    """Drop the lines that :func:`cast_columns` flagged as malformed."""
    return typed.filter(F.isnull("fault")).drop("fault")


def fail_on_malformed(typed: DataFrame) -> DataFrame:
    """Fail the Spark job on the first line that :func:`cast_columns` flagged as malformed."""
    # The nondeterministic partition id also blocks predicate pushdown past this check, which could
    # otherwise let later filters silently drop a malformed line.
    message = F.format_string(
        "malformed line %s (ticker %s, partition %d): %s",
        F.col("line_id").cast("string"),
        "ticker",
        F.spark_partition_id(),
        "fault",
    )
    return typed.filter(F.assert_true(F.isnull("fault"), message).isNull()).drop(
        "fault"
    )


def keep_last(
    typed: DataFrame, by: Sequence[str] = (), order: Sequence[str] = ("line_id",)
) -> DataFrame:
    """Deduplicate by ticker and day, keeping the last line by ``order``.

    ``n_lines`` counts the input lines per key. Partial aggregation reduces the duplicates of
    frequently fetched tickers before the shuffle.
    """
    keys = [*by, *BAR_KEY]
    value_schema = typed.drop(*keys).schema
    n_lines = F.count("*").alias("n_lines")
    if len(order) == 1 and all(
        isinstance(field.dataType, _FIXED_WIDTH_TYPES) for field in value_schema
    ):
        # Fixed-width buffers let Spark use hash aggregation and avoid a sort.
        last_values = (
            F.max_by(name, order[0]).alias(name) for name in value_schema.names
        )
        return typed.groupBy(*keys).agg(*last_values, n_lines)
    # For a directory of part files, the sort key is wider than the bar itself. Aggregating it
    # separately lets Spark prune it from the next shuffle unless the caller reads it.
    sort_key = F.struct(*order)
    value_cols = [name for name in value_schema.names if name not in order]
    deduplicated = typed.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), sort_key).alias("_bar"),
        F.max(sort_key).alias("_place"),
        n_lines,
    )
    unpacked = deduplicated.select(*keys, "_bar.*", "_place.*", "n_lines")
    return unpacked.select(*keys, *value_schema.names, "n_lines")


def fill_corporate_actions(bars: DataFrame) -> DataFrame:
    """Fill null dividends and splits with 0.0, meaning no corporate action on that day."""
    return bars.fillna(0.0, subset=list(ACTION_COLUMNS))


def to_silver(
    deduplicated: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Filter deduplicated lines to valid bars, selecting the passthrough and Silver columns."""
    valid = deduplicated.filter(rules.is_valid_bar())
    return fill_corporate_actions(valid).select(*passthrough_cols, *SILVER_COLUMNS)


def clean(
    lines: DataFrame,
    by: Sequence[str] = (),
    *,
    skip_malformed: bool = False,
    lenient_times: bool = False,
    drop_negative_volume: bool = False,
    report: Observation | None = None,
) -> DataFrame:
    """Transform Bronze lines into Silver rows.

    Deduplication runs before validation, so an invalid last line drops its day even if an earlier
    line was valid. A malformed line fails the job unless ``skip_malformed`` is set.
    ``lenient_times`` accepts date-only values and timestamps without a time zone. ``report``
    receives the :func:`removal_count_aggregates` metrics when the result is first computed.
    """
    handle_malformed = drop_malformed if skip_malformed else fail_on_malformed
    typed = handle_malformed(cast_columns(lines, lenient_times=lenient_times))
    deduplicated = keep_last(typed.select(*by, *SILVER_COLUMNS, "line_id"), by)
    if report is not None:
        deduplicated = deduplicated.observe(
            report, *removal_count_aggregates(malformed=F.lit(False))
        )
    silver = to_silver(deduplicated, by)
    return (
        silver.filter(~rules.has_negative_volume()) if drop_negative_volume else silver
    )


def removal_count_aggregates(malformed: Column) -> list[Column]:
    """Build aggregates over :func:`keep_last` that count lines by the first step to drop them."""
    n_lines = F.col("n_lines")
    outcome = (
        F.when(malformed, "malformed")
        .when(rules.is_incomplete(), "missing")
        .when(rules.has_nonpositive_price(), "nonpositive")
        .when(rules.has_high_below_low(), "inverted")
        .otherwise("kept")
    )
    return [
        F.zeroifnull(F.sum(n_lines)).alias("n_lines"),
        F.zeroifnull(F.sum(F.when(malformed, n_lines))).alias("n_malformed"),
        F.zeroifnull(F.sum(F.when(~malformed, n_lines - 1))).alias("n_duplicate"),
        *(
            F.count_if(outcome == name).alias(f"n_{name}")
            for name in ("missing", "nonpositive", "inverted", "kept")
        ),
    ]


def filter_keyed_lines(lines: DataFrame) -> DataFrame:
    """Return typed, well-formed lines that have a ticker and a date, without validating prices."""
    return drop_malformed(cast_columns(lines)).filter(~rules.has_missing_key())


def filter_valid_lines(lines: DataFrame) -> DataFrame:
    """Return typed, well-formed lines that pass validation, including duplicates."""
    return drop_malformed(cast_columns(lines)).filter(rules.is_valid_bar())
