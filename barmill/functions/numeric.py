"""Arithmetic on prices and returns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Means of decimal prices are often rounding ties that binary floating point can only approximate.
HALF_TOLERANCE = 1e-9
# Doubles at or above this magnitude have no fractional part to round.
DOUBLE_INTEGER_THRESHOLD = 2.0**52


def round_half_away(value: Column, decimals: int) -> Column:
    """Round half away from zero, treating values within ``HALF_TOLERANCE`` of a midpoint as ties.

    The tolerance makes the result independent of summation order. Never returns negative zero.
    ``value`` is referenced several times, so assign a window expression to a column first.
    """
    scale = 10.0**decimals
    scaled = F.abs(value) * scale
    units = F.floor(scaled + (0.5 + HALF_TOLERANCE * scale))
    rounded = F.signum(value) * units / scale + 0.0
    return F.when(scaled < DOUBLE_INTEGER_THRESHOLD, rounded).otherwise(value)


def percent_change(new: Column, old: Column) -> Column:
    """Return the percent change from ``old`` to ``new``, or null if ``old`` is null or zero."""
    return F.try_divide(new - old, old) * 100


def ratio_to_positive(value: Column, baseline: Column) -> Column:
    """Return ``value / baseline`` if the baseline is positive, otherwise null."""
    return F.when(baseline > 0, value / baseline)


def clip(value: Column, low: float, high: float) -> Column:
    """Clamp a value to a range. Null becomes ``low``."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def is_missing(number: Column | str) -> Column:
    """Return true for null or NaN."""
    return F.isnull(number) | F.isnan(number)


def nan_to_null(number: Column | str) -> Column:
    """Replace NaN with null. Use before comparisons, as Spark orders NaN above every number."""
    return F.nanvl(number, F.lit(None))


def is_fractional(number: Column) -> Column:
    """Return true if a number is present but not representable as a 64-bit integer."""
    is_int64 = (number == F.rint(number)) & (number >= -(2.0**63)) & (number < 2.0**63)
    return ~is_missing(number) & ~is_int64
