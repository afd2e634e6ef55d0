-- uses: stg_complaints, stream_staging
WITH staged AS (
    SELECT complaint_id, date_received, unnest(['before', 'after']) AS phase FROM stg_complaints
    UNION ALL
    SELECT complaint_id, date_received, 'after' FROM stream_staging
)
SELECT
    unnest(['stg_complaints', 'int_complaints_enriched']) AS view_name,
    phase,
    count(complaint_id) AS row_count,
    count(DISTINCT complaint_id) AS distinct_ids,
    max(date_received) AS latest_date
FROM (VALUES ('before'), ('after')) AS phases (phase)
LEFT JOIN staged USING (phase)
GROUP BY phase
