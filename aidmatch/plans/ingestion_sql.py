"""DuckDB SQL reference queries for the ingestion jobs."""

from aidmatch.functions.delimited import MISSING_MARKERS
from aidmatch.plans.shared_sql import FILLED_TEXT, SEARCH_CONTEXT, TEXT_FIELDS

_FILES = rf"""(
    SELECT file_id,
        list_transform(
            regexp_extract_all(ltrim(content, chr(65279)), '("[^"]*"|[^"\r\n])+'),
            lambda record: list_transform(
                regexp_extract_all(',' || record, ',("(?:[^"]|"")*"|[^,]*)', 1),
                lambda field: if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
            )
        ) AS records,
        list_transform(records[1], lambda field: replace(lower(field), ' ', '_')) AS names,
        coalesce(list_filter(names, lambda n: n != '' AND n NOT LIKE '%unnamed%'), []) AS kept,
        list_filter(
            {sorted(TEXT_FIELDS)},
            lambda n: NOT list_contains(kept, n)
        ) AS missing,
        CASE
            WHEN names IS NULL THEN 'empty'
            WHEN list_unique(kept) < len(kept) THEN 'repeated_column'
            WHEN len(missing) > 0 THEN 'missing_column'
            ELSE 'ok'
        END AS status
    FROM catalog_files
)"""

_COLUMNS = (*TEXT_FIELDS, "application")

_RECORDS = f"""(
    SELECT file_id, status,
        {", ".join(f"cells[list_position(names, '{name}')] AS {name}" for name in _COLUMNS)}
    FROM (
        SELECT *, list_transform(fields, lambda f: if(f IN {MISSING_MARKERS}, NULL, f)) AS cells
        FROM (SELECT file_id, status, names, unnest(records[2:]) AS fields FROM {_FILES})
    )
    WHERE len(fields) <= len(names)
)"""

PARSED_RECORDS_SQL = f"SELECT * EXCLUDE (status) FROM {_RECORDS}"

INGESTED_CATALOG_SQL = f"""
    SELECT file_id, {FILLED_TEXT}, application, {SEARCH_CONTEXT} AS search_context
    FROM {_RECORDS} WHERE status = 'ok'
"""

HEADER_NAMES_SQL = f"""
    SELECT file_id, pos::INTEGER AS pos, records[1][pos + 1] AS raw_name,
        NOT list_contains(kept, name) AS dropped,
        if(dropped, NULL, name) AS column_name,
        len(list_filter(kept, lambda n: n = name)) > 1 AS collides
    FROM (SELECT *, unnest(names) AS name, unnest(range(len(names))) AS pos FROM {_FILES})
"""

FILE_VALIDATION_SQL = f"""
    SELECT file_id, status, coalesce(array_to_string(missing, ','), '') AS missing_columns,
        len(body) AS n_records,
        len(list_filter(body, lambda fields: len(fields) < len(names))) AS n_short,
        len(list_filter(body, lambda fields: len(fields) > len(names))) AS n_long
    FROM (SELECT *, coalesce(records[2:], []) AS body FROM {_FILES})
"""

TYPED_VALUES_SQL = rf"""
    WITH accepted AS (
        FROM (SELECT file_id, status, names, unnest(records[2:]) AS fields FROM {_FILES})
        SELECT *, list_transform(fields, lambda f: if(f IN {MISSING_MARKERS}, NULL, f)) AS cells
        WHERE status = 'ok' AND len(fields) <= len(names)
    ), entries AS (
        FROM (
            SELECT file_id, coalesce(cells[list_position(names, 'scheme_name')], '') AS scheme_name,
                unnest(names) AS column_name, unnest(cells) AS cell
            FROM accepted
        )
        WHERE cell IS NOT NULL AND column_name NOT IN {("", *TEXT_FIELDS)}
            AND column_name NOT LIKE '%unnamed%'
    ), types AS (
        SELECT column_name, CASE
            WHEN count_if(regexp_full_match(cell, ' *[+-]?\d+ *')
                AND try_cast(cell AS BIGINT) NOTNULL) = (SELECT count(*) FROM accepted)
                THEN 'bigint'
            WHEN bool_and(regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'))
                THEN 'double'
            WHEN bool_and(lower(cell) IN ('true', 'false')) THEN 'boolean'
            ELSE 'string'
        END AS data_type
        FROM entries GROUP BY column_name
    )
    SELECT file_id, scheme_name, column_name, data_type,
        if(data_type = 'bigint', cell, NULL)::BIGINT AS bigint_value,
        if(data_type = 'double', cell, NULL)::DOUBLE AS double_value,
        if(data_type = 'boolean', cell, NULL)::BOOLEAN AS boolean_value,
        if(data_type = 'string', cell, NULL) AS string_value
    FROM entries JOIN types USING (column_name)
"""
