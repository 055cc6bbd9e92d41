"""DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

ARCHIVE_RECORDS_SQL = """
    WITH payloads AS (
        SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
            sha1(coalesce(html, '')) AS payload_digest,
            max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original,
            payload_bytes >= 1000 AND page_id IS DISTINCT FROM original AS revisits
        FROM pages
    )
    SELECT page_id, payload_bytes, payload_digest,
        if(revisits, 'revisit', 'response') AS record_type,
        if(revisits, original, NULL) AS refers_to
    FROM payloads
"""
