"""DuckDB reference queries for the jobs that audit model answers."""

from aidmatch.plans.shared_sql import CALLS, PROFILES, folded

_VERDICTS = f"""(
    SELECT *,
        CASE
            WHEN lower(answer) LIKE '%not eligible%' OR lower(answer) LIKE '%ineligible%' THEN 'no'
            WHEN lower(answer) LIKE '%eligible%' THEN 'yes'
            ELSE 'unclear'
        END AS verdict
    FROM {CALLS} WHERE answer IS NOT NULL
)"""

VERDICT_RATES_SQL = f"""
    SELECT scheme_id, count(*) FILTER (verdict = 'yes') AS n_yes,
        count(*) FILTER (verdict = 'no') AS n_no,
        count(*) FILTER (verdict = 'unclear') AS n_unclear,
        count(DISTINCT profile_id) AS n_profiles,
        count(DISTINCT profile_id) FILTER (verdict = 'yes')
            + count(DISTINCT profile_id) FILTER (verdict = 'no')
            - count(DISTINCT profile_id) FILTER (verdict != 'unclear') AS n_contradicted
    FROM {_VERDICTS} GROUP BY scheme_id
"""

VERDICT_AGREEMENT_SQL = f"""
    WITH verdicts AS (
        SELECT profile_id, scheme_id, last(verdict ORDER BY created_at, completion_id) AS verdict
        FROM {_VERDICTS} GROUP BY ALL
    ),
    decisions AS (
        SELECT profile_id, scheme_id, last(eligible ORDER BY received_at, judgement_id) AS eligible
        FROM judgements WHERE eligible IS NOT NULL GROUP BY ALL
    )
    SELECT {folded("schemecategory")} AS category, verdict, eligible, count(*) AS n_pairs
    FROM verdicts JOIN decisions USING (profile_id, scheme_id) LEFT JOIN schemes USING (scheme_id)
    GROUP BY ALL
"""


def _extract_figures(text: str) -> str:
    # Regex matches cannot overlap, so a second pass removes the commas that the first one skips.
    for _ in range(2):
        text = rf"regexp_replace({text}, '([0-9]),([0-9])', '\1\2', 'g')"
    return f"coalesce(regexp_extract_all({text}, '[0-9]{{4,}}'), [])"


UNSUPPORTED_FIGURES_SQL = f"""
    SELECT DISTINCT completion_id, figure, scheme_id
    FROM (SELECT *, unnest({_extract_figures("answer")}) AS figure FROM {CALLS})
    JOIN {PROFILES} USING (profile_id)
    JOIN schemes USING (scheme_id)
    WHERE NOT list_contains(
        {" || ".join(map(_extract_figures, ["scheme_name", "eligibility", "benefits", "profile"]))}, figure
    )
"""
