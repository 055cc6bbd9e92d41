"""DuckDB reference queries for the streaming output tables once all input has arrived.

Streams with an equivalent batch job are validated against that job's reference query.
"""

from aidmatch.plans.generation_sql import latest_hits
from aidmatch.plans.ingestion_sql import INGESTED_CATALOG_SQL
from aidmatch.plans.revisions_sql import REVISED_ELEMENTS
from aidmatch.plans.shared_sql import (
    CALLS,
    PROFILES,
    REPORT,
    REVISED_SCHEMES,
    filled,
    folded,
    nearest,
    utc_date,
)

STREAMED_CATALOG_SQL = f"SELECT * EXCLUDE (application) FROM ({INGESTED_CATALOG_SQL})"

UPSERTED_INDEX_SQL = f"""
    SELECT scheme_id, pos, value, {filled("scheme_name")}, revision_id
    FROM {REVISED_ELEMENTS} JOIN {REVISED_SCHEMES} USING (scheme_id)
"""

COMPLETE_REPORTS_SQL = f"""
    SELECT profile_id, {REPORT} AS report
    FROM {latest_hits("answer IS NOT NULL AND hit_rank IN (1, 2)")}
    GROUP BY profile_id HAVING count(*) = 2
"""

DAILY_DEMAND_SQL = f"""
    SELECT {utc_date("submitted_at")} AS request_date, {folded("schemecategory")} AS category,
        count(*) AS n_profiles, avg(distance) AS mean_distance
    FROM {nearest(k=1)} JOIN {PROFILES} USING (profile_id) LEFT JOIN schemes USING (scheme_id)
    GROUP BY 1, 2
"""

UNANSWERED_PROFILES_SQL = f"""
    SELECT profile_id, submitted_at, session_id FROM {PROFILES} p
    WHERE NOT EXISTS (
        SELECT 1 FROM {CALLS} c
        WHERE c.profile_id = p.profile_id AND answer IS NOT NULL
            AND epoch_us(created_at) - epoch_us(submitted_at) BETWEEN 0 AND 600000000
    )
"""
