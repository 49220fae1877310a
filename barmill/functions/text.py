"""Locale-independent number formatting for display and language model prompts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from barmill.functions.numeric import round_half_away

NULL_PLACEHOLDER = "n/a"


def format_decimal(value: Column, decimals: int, template: str = "{}") -> Column:
    """Format to fixed decimals at ``{}`` in a printf template; ``NULL_PLACEHOLDER`` for null."""
    text = F.format_string(
        template.format(f"%.{decimals}f"), round_half_away(value, decimals)
    )
    return F.when(value.isNull(), NULL_PLACEHOLDER).otherwise(text)


def money(value: Column) -> Column:
    return format_decimal(value, 2, "${}")


def percent(value: Column) -> Column:
    return format_decimal(value, 3, "{}%%")


def whole_number(value: Column) -> Column:
    """Truncate a number toward zero and format it with comma thousands separators."""
    return F.when(value.isNull(), NULL_PLACEHOLDER).otherwise(
        F.format_string("%,d", value.cast("bigint"))
    )
