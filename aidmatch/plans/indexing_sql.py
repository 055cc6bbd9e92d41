"""DuckDB reference queries for the indexing jobs."""

from aidmatch.plans.shared_sql import (
    PROFILES,
    SEARCH_CONTEXT,
    filled,
    hashed_elements,
    is_valid_vector,
)

_SCHEME_ELEMENTS = hashed_elements("schemes", "scheme_id", SEARCH_CONTEXT)

INDEX_ELEMENTS_SQL = f"""
    SELECT scheme_id, pos, value, {filled("scheme_name")}
    FROM {_SCHEME_ELEMENTS} JOIN schemes USING (scheme_id)
"""

INDEX_SNAPSHOT_SQL = f"""
    SELECT scheme_id, {filled("scheme_name", "eligibility", "benefits")}, application,
        {SEARCH_CONTEXT} AS search_context, coalesce(n, 0)::INTEGER AS n_nonzero
    FROM schemes
    LEFT JOIN (SELECT scheme_id, count(*) AS n FROM {_SCHEME_ELEMENTS} GROUP BY ALL)
        USING (scheme_id)
"""

PROFILE_ELEMENTS_SQL = (
    f"SELECT * FROM {hashed_elements(PROFILES, 'profile_id', 'profile')}"
)

VECTOR_STATUS_SQL = f"""
    SELECT scheme_id,
        CASE
            WHEN embedding IS NULL THEN 'missing'
            WHEN len(embedding) != 384 THEN 'wrong_width'
            WHEN NOT {is_valid_vector()} THEN 'bad_element'
            ELSE 'stored'
        END AS status,
        len(embedding)::INTEGER AS width,
        CASE WHEN status = 'stored'
            THEN sqrt(list_sum(list_transform(embedding::DOUBLE[], lambda x: x * x)))
        END AS norm
    FROM scheme_vectors
"""

VECTOR_STATS_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, count(*) AS n_rows, count(embedding) AS n_vectors,
        min(len(embedding))::INTEGER AS min_dim, max(len(embedding))::INTEGER AS max_dim,
        count(*) FILTER ({is_valid_vector()}) AS n_usable
    FROM {table}
    """ for table in ("scheme_vectors", "profile_vectors"))
