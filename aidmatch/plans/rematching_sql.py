"""DuckDB SQL reference queries for the stored match tables."""

from aidmatch.plans.retrieval_sql import REQUEST_VECTORS
from aidmatch.plans.shared_sql import (
    LATEST_REVISIONS,
    SCHEME_VECTORS,
    nearest,
    utc_date,
)

MATCHES_AFTER_WITHDRAWALS_SQL = f"""
    WITH withdrawn AS (SELECT scheme_id FROM {LATEST_REVISIONS} WHERE change_type = 'delete'),
    remaining AS (SELECT * FROM {SCHEME_VECTORS} ANTI JOIN withdrawn USING (scheme_id)),
    losers AS (SELECT profile_id FROM {nearest()} JOIN withdrawn USING (scheme_id))
    SELECT *, profile_id IN (FROM losers) AS rematched FROM {nearest(items="remaining")}
"""

MATCHES_AFTER_ADDITIONS_SQL = f"""
    WITH days AS (SELECT scheme_id, {utc_date("embedded_at")} AS day FROM scheme_vectors)
    SELECT hits.*, day > (SELECT min(day) FROM days) AS is_new
    FROM {nearest()} hits JOIN days USING (scheme_id)
"""

SESSION_MATCHES_SQL = f"""
    WITH newest AS (
        SELECT * FROM {REQUEST_VECTORS} WHERE session_id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY session_id ORDER BY submitted_at DESC, profile_id DESC
        ) = 1
    )
    SELECT session_id, hit_rank, profile_id, scheme_id, distance
    FROM {nearest("newest")} JOIN newest USING (profile_id)
"""
