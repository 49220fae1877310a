"""Parse raw CSV fields into Bronze records. Shared by all CSV sources."""

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barmill.functions.csv_text import is_invalid_number, parse_number
from barmill.schemas import BRONZE_NUMBER_COLUMNS, NUMBER_COLUMNS


def parse_numbers(df: DataFrame) -> DataFrame:
    """Parse the numeric columns from strings to doubles. Unparseable values become null.

    ``fault`` is set to ``bad_number`` if a column required by Silver contains neither a number nor
    a recognized null marker.
    """
    numbers = {name: F.col(f"_{name}") for name in BRONZE_NUMBER_COLUMNS}
    invalid_flags = (
        is_invalid_number(F.col(name), numbers[name]) for name in NUMBER_COLUMNS
    )
    has_invalid_number = reduce(operator.or_, invalid_flags)
    parsed_df = df.withColumns(
        {f"_{name}": parse_number(F.col(name)) for name in numbers}
    )
    return parsed_df.select(
        *(
            numbers[name].alias(name) if name in numbers else name
            for name in df.columns
        ),
        F.when(has_invalid_number, "bad_number").alias("fault"),
    )
