"""Parse and format bar and snapshot timestamps. Dates and hours are in UTC."""

import re
from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
DEFAULT_LOOKBACK = "1y"

# Spark's cast validates timestamps but accepts many formats, so these patterns enforce the format.
_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d"
_DATETIME_PATTERN = _DATE_PATTERN + r" \d\d:\d\d:\d\d"
_BAR_TIME_PATTERN = _DATETIME_PATTERN + r"[+-]\d\d:\d\d\z"
_UTC_TIME_PATTERN = _DATETIME_PATTERN + r"(\.\d{1,6})?\z"
_TIMEZONE_SUFFIX_PATTERN = r":\d\d(\.\d+)? ?(Z|UTC|[+-]\d\d(:?\d\d)?)\z"
_PERIOD_PATTERN = r"(\d{1,3})(d|mo|y)"
_LOOKBACK_PATTERN = rf"^{_PERIOD_PATTERN}\z"


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be UTC."""
    return dt.replace(tzinfo=UTC) if dt.tzinfo is None else dt.astimezone(UTC)


def parse_bar_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss+HH:MM`` as a timestamp; return null for any other input."""
    return F.when(text.rlike(_BAR_TIME_PATTERN), text.try_cast("timestamp"))


def parse_utc_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss[.ffffff]`` as UTC; return null for any other input."""
    return F.when(
        text.rlike(_UTC_TIME_PATTERN), F.concat(text, F.lit("Z")).try_cast("timestamp")
    )


def parse_any_time(text: Column) -> Column:
    """Parse an ISO date, or a datetime with seconds. The time zone defaults to UTC."""
    trimmed = F.trim(text)
    suffix = (
        F.when(trimmed.rlike(_TIMEZONE_SUFFIX_PATTERN), "")
        .when(trimmed.contains(":"), "Z")
        .otherwise(" 00:00:00Z")
    )
    return F.when(
        trimmed.rlike(_DATE_PATTERN), F.concat(trimmed, suffix).try_cast("timestamp")
    )


def format_utc_time(dt: datetime) -> str:
    """Format ``dt`` as a UTC string that round-trips through :func:`parse_utc_time`."""
    return as_utc(dt).replace(tzinfo=None).isoformat(sep=" ")


def format_local_midnight(day: Column, utc_offset_minutes: Column) -> Column:
    """Format an exchange's local midnight as a string that :func:`parse_bar_time` accepts."""
    abs_minutes = F.abs(utc_offset_minutes)
    return F.concat(
        day.cast("string"),
        F.when(utc_offset_minutes < 0, " 00:00:00-").otherwise(" 00:00:00+"),
        F.lpad(F.floor(abs_minutes / 60).cast("string"), 2, "0"),
        F.lit(":"),
        F.lpad((abs_minutes % 60).cast("string"), 2, "0"),
    )


def utc_day(timestamp: Column | str) -> Column:
    """Return a timestamp's UTC date. Local midnight east of UTC falls on the previous day."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def period_start(timestamp: Column | str, seconds: int) -> Column:
    """Floor a timestamp to the start of its ``seconds``-long interval, aligned to UTC midnight."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(timestamp) / seconds) * seconds)


def lookback_start(lookback: Column, end: date) -> Column:
    """Return the exclusive start date of a lookback (``5d``, ``3mo``, ``1y``) ending on ``end``.

    A null lookback defaults to ``DEFAULT_LOOKBACK``. An invalid format returns null.
    """
    period = F.coalesce(lookback, F.lit(DEFAULT_LOOKBACK))
    amount = F.regexp_extract(period, _LOOKBACK_PATTERN, 1).try_cast("int")
    unit = F.regexp_extract(period, _LOOKBACK_PATTERN, 2)
    return (
        F.when(unit == "d", F.date_sub(F.lit(end), amount))
        .when(unit == "mo", F.add_months(F.lit(end), -amount))
        .when(unit == "y", F.add_months(F.lit(end), -12 * amount))
    )


def period_start_day(period: str, end: date) -> Column:
    """Return :func:`lookback_start` for a literal period, also accepting ``ytd`` and ``max``."""
    named_period_starts = {"ytd": date(end.year - 1, 12, 31), "max": date.min}
    if period in named_period_starts:
        return F.lit(named_period_starts[period].isoformat()).cast("date")
    if not re.fullmatch(_PERIOD_PATTERN, period, re.ASCII):
        raise ValueError(f"{period!r} is no period such as 5d, 3mo, 1y, ytd or max")
    return lookback_start(F.lit(period), end)


def is_outage_active(timestamp: Column) -> Column:
    """Return true if a timestamp falls in the outage interval ``[starts_at, ends_at)``.

    A null ``ends_at`` means the outage is ongoing.
    """
    return (F.col("starts_at") <= timestamp) & (
        F.isnull("ends_at") | (timestamp < F.col("ends_at"))
    )
