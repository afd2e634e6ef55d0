-- uses: export_hits
WITH stored AS (
    SELECT complaint_id, date_received, true AS was_there FROM raw_complaints
    UNION ALL
    SELECT complaint_id, date_received, false FROM export_hits WHERE run_at = (SELECT max(run_at) FROM api_exports)
)
SELECT
    CASE WHEN regexp_matches(date_received, '^\d{4}-\d\d-\d\d') AND date_received >= '0001'
        THEN strftime(try_cast(left(date_received, 10) AS DATE), '%Y-%m') END AS received_month,
    count(*) FILTER (was_there) AS rows_before,
    count(*) AS rows_after,
    count(DISTINCT complaint_id) AS distinct_ids
FROM stored
GROUP BY received_month
