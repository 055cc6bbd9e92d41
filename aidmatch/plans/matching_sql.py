"""DuckDB SQL reference queries for the matching jobs."""

from aidmatch.plans.shared_sql import (
    CATALOG_VECTORS,
    REVISED_SCHEMES,
    TEXT_FIELDS,
    filled,
    hashed_vectors,
    matched_hits,
    matched_reports,
    nearest,
    reports,
)

PROFILE_REPORTS_SQL = matched_reports("schemes")

SERVED_REPORTS_SQL = f"""
    WITH hits AS MATERIALIZED {matched_hits("schemes")}, outdated AS (
        SELECT scheme_id, {filled(*TEXT_FIELDS)} FROM schemes
        EXCEPT SELECT scheme_id, {filled(*TEXT_FIELDS)} FROM {REVISED_SCHEMES}
    )
    SELECT profile_id, report, count(hit_rank)::INTEGER AS n_hits,
        count(outdated.level)::INTEGER AS n_outdated
    FROM ({reports("hits")}) LEFT JOIN hits USING (profile_id) LEFT JOIN outdated USING (scheme_id)
    GROUP BY ALL
"""

REFRESHED_REPORTS_SQL = f"""
    WITH earlier AS MATERIALIZED {matched_hits("schemes")},
        later AS MATERIALIZED {matched_hits(REVISED_SCHEMES)},
        asked AS (FROM later ANTI JOIN earlier USING (profile_id, prompt))
    SELECT profile_id, b.report, a.report != b.report AS changed,
        count(prompt)::INTEGER AS n_new_prompts
    FROM ({reports("earlier")}) a
    JOIN ({reports("later")}) b USING (profile_id)
    LEFT JOIN asked USING (profile_id)
    GROUP BY ALL
"""

DESCRIBED_HITS_SQL = f"""
    SELECT hits.*, {filled("scheme_name", "eligibility", "benefits")}
    FROM {nearest(items=CATALOG_VECTORS)} hits JOIN schemes USING (scheme_id)
"""

_QUESTIONS = """(
    SELECT conv_id, first(text ORDER BY turn, text) AS text
    FROM conversations WHERE role = 'user' AND turn IS NOT NULL AND text IS NOT NULL GROUP BY ALL
)"""

NEAREST_DOCUMENTS_SQL = "SELECT * FROM " + nearest(
    hashed_vectors(_QUESTIONS, "conv_id", "text"),
    hashed_vectors("documents", "doc_id", "text"),
    query_key="conv_id",
    item_key="doc_id",
)
