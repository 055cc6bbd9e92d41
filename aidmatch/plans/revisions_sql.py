"""DuckDB SQL reference queries for the revision jobs."""

from aidmatch.plans.shared_sql import (
    CALLS,
    FILLED_TEXT,
    LATEST_REVISIONS,
    REVISED_SCHEMES,
    SEARCH_CONTEXT,
    SEARCH_FIELDS,
    filled,
    hashed_elements,
    is_valid_vector,
)

REVISED_ELEMENTS = hashed_elements(REVISED_SCHEMES, "scheme_id", SEARCH_CONTEXT)

MERGED_CATALOG_SQL = f"""
    SELECT scheme_id, {FILLED_TEXT}, application, state_name,
        {SEARCH_CONTEXT} AS search_context, revision_id
    FROM {REVISED_SCHEMES}
"""


def _changed_columns(*columns: str) -> str:
    diff_exprs = (
        f"if(coalesce(a.{c}, '') != coalesce(b.{c}, ''), '{c}', NULL)"
        for c in sorted(columns)
    )
    return f"concat_ws(',', {', '.join(diff_exprs)})"


_ALL_CHANGED_COLUMNS = _changed_columns(
    *SEARCH_FIELDS, "benefits", "application", "state_name"
)

CATALOG_CHANGES_SQL = f"""
    SELECT scheme_id,
        CASE
            WHEN a.scheme_id IS NULL THEN 'added'
            WHEN b.scheme_id IS NULL THEN 'removed'
            WHEN {_ALL_CHANGED_COLUMNS} != '' THEN 'changed'
        END AS change,
        if(change = 'changed', {_ALL_CHANGED_COLUMNS}, NULL) AS changed_columns,
        change = 'added' OR change = 'changed' AND {_changed_columns(*SEARCH_FIELDS)} != ''
            AS needs_embedding
    FROM schemes a FULL JOIN {REVISED_SCHEMES} b USING (scheme_id) WHERE change IS NOT NULL
"""

REFRESHED_INDEX_SQL = f"""
    SELECT scheme_id, pos, value, a.text IS DISTINCT FROM b.text AS reembedded
    FROM {REVISED_ELEMENTS}
    JOIN (SELECT scheme_id, {SEARCH_CONTEXT} AS text FROM {REVISED_SCHEMES}) b USING (scheme_id)
    LEFT JOIN (SELECT scheme_id, {SEARCH_CONTEXT} AS text FROM schemes) a USING (scheme_id)
"""

INDEX_ALIGNMENT_SQL = f"""
    SELECT scheme_id,
        CASE
            WHEN listed.scheme_id IS NULL THEN 'orphan'
            WHEN v.scheme_id IS NULL THEN 'missing'
            WHEN NOT {is_valid_vector()} THEN 'unusable'
            WHEN r.revised_at > embedded_at THEN 'stale'
            ELSE 'ok'
        END AS status,
        embedded_at, r.revised_at
    FROM {REVISED_SCHEMES} listed
    FULL JOIN scheme_vectors v USING (scheme_id)
    LEFT JOIN {LATEST_REVISIONS} r USING (scheme_id)
"""

OUTDATED_ANALYSES_SQL = f"""
    WITH versions AS (
        SELECT scheme_id, {filled("eligibility", "benefits")} FROM schemes
        UNION BY NAME
        SELECT scheme_id, revised_at, revision_id, change_type = 'delete' AS withdrawn,
            {filled("eligibility", "benefits")}
        FROM scheme_revisions
    ),
    material AS (
        SELECT * FROM versions
        WINDOW history AS (PARTITION BY scheme_id ORDER BY revised_at NULLS FIRST, revision_id)
        QUALIFY withdrawn
            OR eligibility != lag(eligibility) OVER history
            OR benefits != lag(benefits) OVER history
    )
    SELECT completion_id, profile_id, scheme_id, revision_id, withdrawn
    FROM {CALLS} JOIN material USING (scheme_id)
    WHERE answer IS NOT NULL AND revised_at > created_at
    QUALIFY row_number() OVER (PARTITION BY completion_id ORDER BY revised_at, revision_id) = 1
"""
