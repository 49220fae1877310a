"""DuckDB SQL equivalents of the queries in :mod:`barmill.plans.extraction`.

Multiline CSV records are not supported.
"""

from barmill.plans.inputs_sql import (
    NUMBERS,
    gold,
    parse_snapshot_time,
    silver,
    cast_to_silver,
)
from barmill.schemas import (
    BRONZE_COLUMNS,
    BRONZE_NUMBER_COLUMNS,
    NUMBER_COLUMNS,
    SILVER_COLUMNS,
)

_DECIMAL = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
_FIELD = ',("(?:[^"]|"")*"?|[^,]*)'
_QUOTED_FIELD = '^"((?:[^"]|"")*)'

_SELECTED_FIELDS = ", ".join(
    f"nullif(fields[list_position(names, '{name}')], '') AS {name}"
    for name in BRONZE_COLUMNS
)
_PARSED_NUMBERS = ", ".join(
    f"CASE WHEN regexp_full_match({name}, '{_DECIMAL}') THEN {name}::DOUBLE END AS {name}"
    for name in BRONZE_NUMBER_COLUMNS
)
_HAS_INVALID_NUMBER = " OR ".join(
    f"NOT regexp_full_match(texts.{name}, '{_DECIMAL}|NaN|NA|N/A|null')"
    for name in NUMBER_COLUMNS
)


def _list_difference(left: str, right: str) -> str:
    difference = f"list_filter({left}, lambda name: NOT list_contains({right}, name))"
    return f"coalesce(array_to_string(list_sort(list_distinct({difference})), ','), '')"


FILES_CTE = f"""
    files AS (
        SELECT *, blob_name = max(blob_name) OVER (PARTITION BY container) AS is_latest,
               list_transform(
                   list_filter(regexp_split_to_array(content, '\\r?\\n|\\r$'),
                               lambda line: line <> ''),
                   lambda line: list_transform(
                       regexp_extract_all(',' || line, '{_FIELD}', 1),
                       lambda field: if(starts_with(field, '"'),
                                        replace(regexp_extract(field, '{_QUOTED_FIELD}', 1), '""', '"'),
                                        field))) AS records
        FROM blob_files WHERE starts_with(blob_name, 'raw/')),
    headers AS (
        SELECT container, blob_name, is_latest, records,
               list_transform(coalesce(records[1], []),
                              lambda name: replace(lower(name), ' ', '_')) AS names
        FROM files),
    texts AS (
        SELECT container, blob_name, is_latest, line_id, {_SELECTED_FIELDS}
        FROM (SELECT * EXCLUDE (records), unnest(records[2:]) AS fields,
                     generate_subscripts(records[2:], 1) AS line_id FROM headers)),
    parsed AS (
        SELECT * REPLACE ({_PARSED_NUMBERS}), coalesce({_HAS_INVALID_NUMBER}, false) AS has_junk FROM texts),
    lines AS ({cast_to_silver("parsed")}),
    verdicts AS (
        SELECT container, blob_name, is_latest, min(CASE
                   WHEN missing <> '' THEN 'missing_columns: ' || missing
                   WHEN has_junk THEN 'bad_number'
                   WHEN bad_date THEN 'bad_date'
                   WHEN bad_ingested_at THEN 'bad_ingested_at'
                   WHEN fractional THEN 'fractional_volume' END) AS reason
        FROM (SELECT container, blob_name, is_latest,
                     {_list_difference(str(list(SILVER_COLUMNS)), "names")} AS missing FROM headers)
        LEFT JOIN lines USING (container, blob_name, is_latest)
        GROUP BY ALL)"""

EXTRACT_LATEST_CSV_SQL = f"""
    WITH {FILES_CTE}
    SELECT container, blob_name, line_id AS line_no, date, {NUMBERS}, ticker, ingested_at
    FROM parsed WHERE is_latest"""

CSV_ARCHIVE_COMPACTION_SQL = f"""
    WITH {FILES_CTE}
    SELECT container, blob_name, line_id AS line_no, {", ".join(BRONZE_COLUMNS)} FROM parsed"""

SNAPSHOT_CATALOG_SQL = f"""
    WITH {FILES_CTE}
    SELECT container, blob_name,
           row_number() OVER (PARTITION BY container ORDER BY blob_name)::INTEGER AS position,
           is_latest, {parse_snapshot_time("blob_name")} AS snapshot_time, strlen(content) AS n_bytes
    FROM files"""

NORMALIZE_NAMES_SQL = f"""
    WITH {FILES_CTE}
    SELECT container, blob_name, generate_subscripts(names, 1)::INTEGER AS ordinal,
           unnest(names) AS column_name
    FROM headers"""

CSV_HEADER_DRIFT_SQL = f"""
    WITH {FILES_CTE}
    SELECT container, blob_name, len(names)::INTEGER AS n_columns,
           {_list_difference(str(list(SILVER_COLUMNS)), "names")} AS missing,
           CASE WHEN earlier IS NOT NULL THEN {_list_difference("names", "earlier")} END AS added,
           CASE WHEN earlier IS NOT NULL THEN {_list_difference("earlier", "names")} END AS removed
    FROM (SELECT container, blob_name, names,
                 lag(names) OVER (PARTITION BY container ORDER BY blob_name) AS earlier
          FROM headers)"""

SNAPSHOT_VERDICTS_SQL = (
    f"WITH {FILES_CTE} SELECT container, blob_name, reason FROM verdicts"
)

CONTAINER_REBUILD_SQL = f"""
    WITH {FILES_CTE},
    loaded AS (
        SELECT * FROM lines SEMI JOIN (FROM verdicts WHERE is_latest AND reason IS NULL)
        USING (container, blob_name)),
    silver AS ({silver("loaded", by="container,")})
    {gold("silver", by="container,")}"""

CONTAINERS_WITHOUT_SNAPSHOT_SQL = """
    SELECT container FROM blob_files
    GROUP BY container HAVING NOT bool_or(starts_with(blob_name, 'raw/'))"""
