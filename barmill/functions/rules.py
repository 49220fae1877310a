"""Data quality rules for bars, expressed as predicates that are true on a violation.

Predicates never evaluate to null and work on both raw and typed rows. Missing numbers are
excluded from comparisons.
"""

import operator
from functools import cache, reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from barmill.functions.numeric import is_missing, nan_to_null
from barmill.schemas import PRICE_COLUMNS


def has_missing_key() -> Column:
    return F.isnull("ticker") | F.isnull("date")


def has_missing_value() -> Column:
    return reduce(operator.or_, map(is_missing, (*PRICE_COLUMNS, "volume")))


@cache
def is_incomplete() -> Column:
    return has_missing_key() | has_missing_value()


def has_nonpositive_price() -> Column:
    # ``least`` skips nulls and returns NaN only if all non-null values are NaN.
    return _null_to_false(F.least(*PRICE_COLUMNS) <= 0)


def has_high_below_low() -> Column:
    return _null_to_false(F.col("high") < nan_to_null("low"))


def has_negative_volume() -> Column:
    return _null_to_false(F.col("volume") < 0)


@cache
def is_valid_bar() -> Column:
    """Return true if a bar is valid for Silver. Does not apply the opt-in negative volume rule."""
    return ~(is_incomplete() | has_nonpositive_price() | has_high_below_low())


def _null_to_false(condition: Column) -> Column:
    return condition.eqNullSafe(True)
