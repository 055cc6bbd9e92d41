"""DuckDB SQL reference queries for the retrieval jobs."""

from aidmatch.plans.shared_sql import (
    DISTANCE,
    CATALOG_VECTORS,
    PROFILE_VECTORS,
    PROFILES,
    SCHEME_VECTORS,
    SEARCH_CONTEXT,
    folded,
    is_valid_vector,
    nearest,
    tokens,
)

REQUEST_VECTORS = (
    f"(SELECT * FROM {PROFILE_VECTORS} JOIN {PROFILES} USING (profile_id))"
)

NEAREST_SCHEMES_SQL = f"SELECT * FROM {nearest()}"

NEWEST_PROFILE_HITS_SQL = "SELECT * FROM " + nearest(
    f"(SELECT * FROM {REQUEST_VECTORS} ORDER BY submitted_at DESC, profile_id DESC LIMIT 1)"
)

OUTREACH_PROFILES_SQL = "SELECT * FROM " + nearest(
    SCHEME_VECTORS, PROFILE_VECTORS, 20, "scheme_id", "profile_id"
)

RELATED_SCHEMES_SQL = "SELECT * FROM " + nearest(
    SCHEME_VECTORS,
    f"(SELECT scheme_id AS related_id, embedding FROM {SCHEME_VECTORS})",
    k=5,
    query_key="scheme_id",
    item_key="related_id",
    allowed="scheme_id != related_id",
)

ANY_WIDTH_NEIGHBOURS_SQL = f"""
    WITH usual AS (
        SELECT len(embedding) AS width FROM embeddings WHERE len(embedding) > 0
        GROUP BY width ORDER BY count(*) DESC, width LIMIT 1
    ),
    usable AS (SELECT vec_id, embedding FROM embeddings, usual WHERE {is_valid_vector("width")}),
    others AS (SELECT vec_id AS neighbour_id, embedding FROM usable)
    SELECT *
    FROM {nearest("usable", "others", 2, "vec_id", "neighbour_id", "vec_id != neighbour_id")}
"""

SCHEMES_WITHIN_RADIUS_SQL = f"""
    SELECT profile_id, scheme_id, {DISTANCE} AS distance
    FROM {PROFILE_VECTORS} q, {SCHEME_VECTORS} i WHERE distance <= 0.3
"""

HOME_STATE_HITS_SQL = "SELECT * FROM " + nearest(
    REQUEST_VECTORS,
    CATALOG_VECTORS,
    allowed=f"""
        {folded("i.level")} = 'central'
        OR nullif({folded("i.state_name")}, '') = {folded("q.state_name")}
    """,
)

BEST_PER_CATEGORY_SQL = f"""
    SELECT profile_id, {folded("schemecategory")} AS category, scheme_id, {DISTANCE} AS distance
    FROM {PROFILE_VECTORS} q, {CATALOG_VECTORS} i WHERE category != ''
    QUALIFY row_number() OVER (PARTITION BY profile_id, category ORDER BY distance, scheme_id) = 1
"""

DISTINCT_NAME_HITS_SQL = f"""
    WITH pairs AS MATERIALIZED (
        SELECT profile_id, scheme_id, {DISTANCE} AS distance, {folded("scheme_name")} AS name
        FROM {PROFILE_VECTORS} q, {CATALOG_VECTORS} i
    ),
    firsts AS (
        SELECT * FROM pairs
        QUALIFY row_number() OVER (PARTITION BY profile_id ORDER BY distance, scheme_id) = 1
    )
    SELECT profile_id, 1 AS hit_rank, scheme_id, distance FROM firsts
    UNION ALL
    SELECT profile_id, 2, p.scheme_id, p.distance
    FROM pairs p JOIN firsts f USING (profile_id)
    WHERE p.scheme_id != f.scheme_id AND (p.name = '' OR p.name != f.name)
    QUALIFY row_number() OVER (PARTITION BY profile_id ORDER BY p.distance, p.scheme_id) = 1
"""

UNSEEN_HITS_SQL = f"""
    WITH seen AS (
        SELECT me.profile_id, list(DISTINCT c.scheme_id) AS scheme_ids
        FROM {PROFILES} me
        JOIN {PROFILES} other
            ON me.session_id = other.session_id OR me.profile_id = other.profile_id
        JOIN completions c ON c.profile_id = other.profile_id
        GROUP BY ALL
    ),
    requests AS (SELECT * FROM {REQUEST_VECTORS} LEFT JOIN seen USING (profile_id))
    SELECT * FROM {nearest("requests", allowed="list_contains(scheme_ids, scheme_id) IS NOT TRUE")}
"""

KEYWORD_HITS_SQL = f"""
    WITH texts AS (SELECT scheme_id, {tokens(SEARCH_CONTEXT)} AS terms FROM schemes),
    corpus AS (SELECT count(*) AS n_schemes, avg(len(terms)) AS mean_length FROM texts),
    postings AS (
        SELECT scheme_id, length, term, count(*)::DOUBLE AS f
        FROM (SELECT scheme_id, len(terms) AS length, unnest(terms) AS term FROM texts) GROUP BY ALL
    ),
    holders AS (SELECT term, count(*)::DOUBLE AS n FROM postings GROUP BY ALL),
    asked AS (SELECT DISTINCT profile_id, unnest({tokens("profile")}) AS term FROM profiles),
    scores AS (
        SELECT profile_id, scheme_id, round(sum(
            greatest(0, ln((n_schemes - n + 0.5) / (n + 0.5)))
            * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * length / mean_length))
        ), 9) AS score
        FROM asked JOIN holders USING (term) JOIN postings USING (term), corpus GROUP BY ALL
    )
    SELECT profile_id,
        row_number() OVER (PARTITION BY profile_id ORDER BY score DESC, scheme_id)::INTEGER
            AS hit_rank,
        scheme_id, score
    FROM scores WHERE score > 0 QUALIFY hit_rank <= 10
"""

FUSED_HITS_SQL = f"""
    WITH k AS ({KEYWORD_HITS_SQL}),
    v AS {nearest(REQUEST_VECTORS, CATALOG_VECTORS, 10)},
    fused AS (
        SELECT profile_id, scheme_id,
            round(coalesce(1 / (60 + k.hit_rank), 0) + coalesce(1 / (60 + v.hit_rank), 0), 9)
                AS score,
            k.hit_rank AS keyword_rank, v.hit_rank AS vector_rank
        FROM k FULL JOIN v USING (profile_id, scheme_id)
    )
    SELECT profile_id,
        row_number() OVER (PARTITION BY profile_id ORDER BY score DESC, scheme_id)::INTEGER
            AS hit_rank,
        scheme_id, score, keyword_rank, vector_rank
    FROM fused QUALIFY hit_rank <= 2
"""
