"""DuckDB reference queries for the evaluation jobs."""

from aidmatch.plans.retrieval_sql import HOME_STATE_HITS_SQL
from aidmatch.plans.shared_sql import (
    DISTANCE,
    JUDGED_PAIRS,
    CATALOG_VECTORS,
    PROFILE_VECTORS,
    PROFILES,
    SCHEME_VECTORS,
    SEARCH_FIELDS,
    SERVED_PAIRS,
    folded,
    hashed_vectors,
    concat_search_fields,
    nearest,
)

SERVED_PAIR_DISTANCES_SQL = f"""
    SELECT profile_id, scheme_id, {DISTANCE} AS distance
    FROM {SERVED_PAIRS}
    LEFT JOIN {PROFILE_VECTORS} q USING (profile_id)
    LEFT JOIN {SCHEME_VECTORS} i USING (scheme_id)
"""

MATCH_DRIFT_SQL = f"""
    WITH hits AS MATERIALIZED {nearest()}
    SELECT profile_id, count(*)::INTEGER AS n_served, count(hits.hit_rank)::INTEGER AS n_kept,
        min(best.distance) AS best_distance, min(served.distance) AS served_distance
    FROM ({SERVED_PAIR_DISTANCES_SQL}) served
    JOIN {PROFILE_VECTORS} USING (profile_id)
    LEFT JOIN hits USING (profile_id, scheme_id)
    LEFT JOIN (SELECT profile_id, distance FROM hits WHERE hit_rank = 1) best USING (profile_id)
    GROUP BY profile_id
"""

SCHEME_DEMAND_SQL = f"""
    SELECT scheme_id, count(*) FILTER (hit_rank = 1) AS n_first,
        count(*) FILTER (hit_rank = 2) AS n_second, avg(distance) AS mean_distance
    FROM {SCHEME_VECTORS} LEFT JOIN {nearest()} USING (scheme_id) GROUP BY scheme_id
"""

COVERAGE_GAPS_SQL = f"""
    SELECT {folded("state_name")} AS state_name, count(*) AS n_profiles,
        count(*) FILTER (distance > 0.7) AS n_uncovered, median(distance) AS median_distance
    FROM {nearest(k=1)} JOIN {PROFILES} USING (profile_id) GROUP BY 1
"""

_STATE_VECTORS = f"""(
    FROM {CATALOG_VECTORS} WHERE {folded("level")} != 'central' AND {folded("state_name")} != ''
)"""

MISSING_SCHEMES_SQL = f"""
    WITH best AS {nearest(items=_STATE_VECTORS, k=1)},
        at_home AS (FROM ({HOME_STATE_HITS_SQL}) WHERE hit_rank = 1)
    SELECT {folded("p.state_name")} AS state_name, s.scheme_id, scheme_name,
        {folded("s.state_name")} AS offered_in, count(*) AS n_profiles,
        avg(best.distance) AS mean_distance
    FROM best
    JOIN schemes s USING (scheme_id)
    JOIN {PROFILES} p USING (profile_id)
    LEFT JOIN at_home USING (profile_id)
    WHERE {folded("p.state_name")} != '' AND (at_home.distance > best.distance + 0.1) IS NOT FALSE
    GROUP BY 1, 2, 3, 4
"""

RETRIEVAL_QUALITY_SQL = f"""
    SELECT profile_id, count(*)::INTEGER AS n_relevant,
        count(*) FILTER (hit_rank <= 2) / 2 AS precision_at_2,
        count(hit_rank) / count(*) AS recall_at_10,
        coalesce(1 / min(hit_rank), 0) AS reciprocal_rank
    FROM {JUDGED_PAIRS}
    JOIN {PROFILE_VECTORS} USING (profile_id)
    LEFT JOIN {nearest(k=10)} USING (profile_id, scheme_id)
    WHERE relevant GROUP BY profile_id
"""

_CONTEXT_RECIPES = {
    "standard": concat_search_fields(*SEARCH_FIELDS),
    "with_benefits": concat_search_fields(*SEARCH_FIELDS, "benefits"),
    "without_details": concat_search_fields(
        "scheme_name", "schemecategory", "level", "tags", "eligibility"
    ),
}

RECIPE_COMPARISON_SQL = f"""
    WITH requests AS MATERIALIZED {hashed_vectors(PROFILES, "profile_id", "profile")}
""" + " UNION ALL ".join(
    f"""
    SELECT '{recipe}' AS recipe, count(DISTINCT profile_id) AS n_profiles,
        count(DISTINCT profile_id) FILTER (hit_rank IS NOT NULL) AS n_found,
        count(*) FILTER (hit_rank = 1) AS n_first
    FROM {JUDGED_PAIRS}
    JOIN requests USING (profile_id)
    LEFT JOIN {nearest("requests", hashed_vectors("schemes", "scheme_id", context_sql))}
        USING (profile_id, scheme_id)
    WHERE relevant
    """ for recipe, context_sql in _CONTEXT_RECIPES.items()
)

JUDGED_DISTANCES_SQL = f"""
    SELECT profile_id, scheme_id, relevant, {DISTANCE} AS distance
    FROM {JUDGED_PAIRS}
    JOIN {PROFILE_VECTORS} q USING (profile_id)
    JOIN {SCHEME_VECTORS} i USING (scheme_id)
"""

BEST_CUTOFF_SQL = f"""
    WITH cutoffs AS (
        SELECT distance AS cutoff, count(*) OVER () AS n_pairs,
            count(*) FILTER (relevant) OVER () AS n_relevant,
            count(*) OVER (ORDER BY distance) AS n_shown,
            count(*) FILTER (relevant) OVER (ORDER BY distance) AS n_shown_relevant
        FROM ({JUDGED_DISTANCES_SQL})
    )
    SELECT cutoff, 2 * n_shown_relevant / (n_shown + n_relevant) AS f1, * EXCLUDE (cutoff)
    FROM cutoffs ORDER BY f1 DESC, cutoff LIMIT 1
"""
