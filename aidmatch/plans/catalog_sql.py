"""DuckDB reference queries for the catalog jobs."""

from aidmatch.plans.shared_sql import (
    FILLED_TEXT,
    SEARCH_CONTEXT,
    TEXT_FIELDS,
    filled,
    tokens,
)

CURATED_CATALOG_SQL = f"""
    SELECT scheme_id, {FILLED_TEXT}, application, state_name, {SEARCH_CONTEXT} AS search_context
    FROM schemes
"""

EXPORTED_CATALOG_SQL = f"""
    SELECT * REPLACE ({filled("application", "state_name")}) FROM ({CURATED_CATALOG_SQL})
"""

CATALOG_PREVIEW_SQL = f"""
    WITH shown AS (SELECT * FROM schemes ORDER BY scheme_id LIMIT 10)
    SELECT scheme_id, 'raw' AS stage, {", ".join(TEXT_FIELDS)} FROM shown
    UNION ALL
    SELECT scheme_id, 'filled', {FILLED_TEXT} FROM shown
"""

FIELD_COMPLETENESS_SQL = " UNION ALL ".join(rf"""
    SELECT '{column}' AS column_name, count(*) AS n_rows, count(*) - count({column}) AS n_null,
        count(*) FILTER (regexp_full_match({column}, '[ \t\n\r]*')) AS n_blank,
        avg(length({column})) AS mean_chars, max(length({column}))::INTEGER AS max_chars
    FROM schemes
    """ for column in TEXT_FIELDS)

TRUNCATED_CONTEXTS_SQL = f"""
    SELECT scheme_id, len({tokens(SEARCH_CONTEXT)})::INTEGER AS n_tokens,
        coalesce(len({tokens("eligibility")}), 0)::INTEGER AS eligibility_tokens,
        least(eligibility_tokens, n_tokens - 256) AS eligibility_lost
    FROM schemes WHERE n_tokens > 256
"""
