"""DuckDB reference query for the end-to-end pipeline, from input files to reports."""

from aidmatch.plans.ingestion_sql import INGESTED_CATALOG_SQL
from aidmatch.plans.shared_sql import matched_reports

REPORTS_FROM_FILES_SQL = f"""
    WITH entries AS MATERIALIZED (
        SELECT *, row_number() OVER (ORDER BY scheme_name, eligibility, benefits) AS scheme_id
        FROM ({INGESTED_CATALOG_SQL})
    )
    {matched_reports("entries")}
"""
