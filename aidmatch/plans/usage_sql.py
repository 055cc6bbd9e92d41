"""DuckDB reference queries for the values that the usage jobs return or estimate."""

from aidmatch.plans.shared_sql import CALLS, utc_date

DAILY_USAGE_SQL = f"""
    SELECT {utc_date("created_at")} AS call_date, count(*) AS n_calls,
        count(DISTINCT profile_id) AS n_profiles, count(error) AS n_failed,
        count(*) FILTER (response.choices[1].finish_reason = 'length') AS n_cut,
        coalesce(sum(response.usage.prompt_tokens), 0)::BIGINT AS prompt_tokens,
        coalesce(sum(response.usage.completion_tokens), 0)::BIGINT AS completion_tokens,
        avg(latency_ms) AS mean_latency_ms
    FROM {CALLS} GROUP BY 1
"""

SORTED_LATENCIES_SQL = f"""
    SELECT {utc_date("created_at")} AS call_date, list(latency_ms ORDER BY latency_ms) AS latencies
    FROM {CALLS} WHERE error IS NULL AND latency_ms IS NOT NULL GROUP BY 1
"""

EXACT_REACH_SQL = f"""
    SELECT scheme_id, count(DISTINCT {utc_date("created_at")})::INTEGER AS n_days,
        count(DISTINCT session_id) AS n_sessions
    FROM completions JOIN profiles USING (profile_id)
    WHERE session_id IS NOT NULL GROUP BY scheme_id
"""
