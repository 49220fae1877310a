"""Parse CSV text stored in a column, where each row may have its own header.

Spark's ``from_csv`` parses one record with a fixed schema. These expressions return records and
fields as arrays instead, so fields can be selected by their position in the header.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from barmill.functions.numeric import nan_to_null

# Tokens that represent a missing value in a numeric field.
MISSING_TOKENS = ("NaN", "NA", "N/A", "null")

# Only a leading quote starts a quoted field. An unclosed quote extends to the end of the text.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD_IN_FILE = rf'(?:"{_QUOTED_TEXT}"?+)?+[^,\n]*+'
_RECORD = rf"(?=[^\n])({_FIELD_IN_FILE}(?:,{_FIELD_IN_FILE})*+)"
_FIELD_AFTER_COMMA = rf',((?:"{_QUOTED_TEXT}"?+)?+[^,]*+)'
# For strings limited to these characters, Spark's cast accepts exactly the valid decimal numbers.
_NUMERIC_CHARS_PATTERN = r"^[0-9.eE+ -]*+\z"


def split_records(content: Column) -> Column:
    """Split file content on LF or CRLF into non-empty records. Quoted fields may span lines."""
    raw_records = F.when(
        content.contains('"'), F.regexp_extract_all(content, F.lit(_RECORD))
    ).otherwise(F.split(content, "\n"))
    return F.array_remove(F.transform(raw_records, _strip_carriage_return), "")


def first_record(content: Column) -> Column:
    """Return the first non-empty record without splitting the whole file, or null if none."""
    record = F.regexp_extract(content, rf"^(?:\r?\n)*+{_RECORD}", 1)
    return F.nullif(_strip_carriage_return(record), F.lit(""))


def has_unclosed_quote(line: Column) -> Column:
    """Return true if the first line of a record ends inside a quoted field."""
    unclosed_quote_pattern = (
        rf'^(?:(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+,)*+"{_QUOTED_TEXT}\z'
    )
    return line.contains('"') & line.rlike(unclosed_quote_pattern)


def split_fields(record: Column) -> Column:
    """Split a record into fields, stripping enclosing quotes and unescaping doubled quotes."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(_FIELD_AFTER_COMMA)
    )
    unquoted = F.transform(raw_fields, _unquote)
    return F.when(record.contains('"'), unquoted).otherwise(F.split(record, ","))


def normalize_name(name: Column) -> Column:
    """Lowercase a column name and replace spaces with underscores."""
    return F.translate(F.lower(name), " ", "_")


def parse_header(content: Column) -> Column:
    """Return the normalized column names in file order, or an empty array for an empty file."""
    return F.coalesce(
        F.transform(split_fields(first_record(content)), normalize_name), F.array()
    )


def format_name_difference(names: Column, other_names: Column) -> Column:
    """Return the distinct names not in ``other_names`` as a sorted, comma-separated string."""
    return F.array_join(F.sort_array(F.array_except(names, other_names)), ",")


def parse_number(text: Column) -> Column:
    """Parse a finite decimal with optional sign, exponent and surrounding spaces; else null."""
    number = F.when(text.rlike(_NUMERIC_CHARS_PATTERN), text.try_cast("double"))
    # An exponent that overflows gives infinity, and infinity times zero is NaN.
    return nan_to_null(number + number * 0)


def is_invalid_number(text: Column, parsed_value: Column) -> Column:
    """Return true if ``text`` failed to parse as a number and is not a missing value."""
    return parsed_value.isNull() & text.isNotNull() & ~text.isin("", *MISSING_TOKENS)


def _unquote(field: Column) -> Column:
    stripped = F.regexp_replace(field, rf'^"({_QUOTED_TEXT})"?', "$1")
    unescaped = F.replace(stripped, F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), unescaped).otherwise(field)


def _strip_carriage_return(record: Column) -> Column:
    return F.when(
        record.endswith("\r"), F.left(record, F.length(record) - 1)
    ).otherwise(record)
