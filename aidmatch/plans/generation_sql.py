"""DuckDB reference queries for the generation jobs."""

from aidmatch.plans.shared_sql import CALLS, prompts, reports

PROMPTS_SQL = f"SELECT profile_id, scheme_id, prompt FROM {prompts()}"

ANALYSES_SQL = f"""
    SELECT profile_id, scheme_id, words AS prompt_words, words >= 2048 AS failed, analysis
    FROM {prompts()}
"""

RESUMED_ANALYSES_SQL = f"""
    WITH kept AS (
        SELECT * FROM {CALLS} WHERE answer IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY profile_id, scheme_id ORDER BY created_at DESC, completion_id DESC
        ) = 1
    )
    SELECT profile_id, scheme_id,
        CASE
            WHEN kept.analysis IS NOT NULL THEN 'kept'
            WHEN words >= 2048 THEN 'overflow'
            ELSE 'generated'
        END AS status,
        coalesce(kept.analysis, asked.analysis) AS analysis
    FROM {prompts()} asked LEFT JOIN kept USING (profile_id, scheme_id)
"""

COMPLETION_TEXTS_SQL = f"""
    SELECT completion_id, analysis, response.choices[1].finish_reason AS finish_reason FROM {CALLS}
"""


def latest_hits(predicate: str = "true") -> str:
    """Build a subquery of the latest matching completion per profile and rank, with its scheme name."""
    return f"""(
        SELECT profile_id, hit_rank, scheme_name, analysis
        FROM {CALLS} LEFT JOIN schemes USING (scheme_id) WHERE {predicate}
        QUALIFY row_number() OVER (
            PARTITION BY profile_id, hit_rank ORDER BY created_at DESC, completion_id DESC
        ) = 1
    )"""


LOGGED_REPORTS_SQL = reports(latest_hits())

PROMPT_BUDGET_SQL = f"""
    SELECT scheme_id, count(*) AS n_prompts, sum(words)::BIGINT AS total_words,
        max(words) AS max_words, count(*) FILTER (words >= 2048) AS n_overflow,
        count(*) FILTER (words BETWEEN 1849 AND 2047) AS n_tight
    FROM {prompts()} GROUP BY scheme_id
"""
