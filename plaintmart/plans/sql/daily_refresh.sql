-- uses: quality_report
-- reading: incremental_load as raw_complaints
WITH sizes (relation, row_count) AS (
    SELECT 'raw_complaints', count(*) FROM raw_complaints
    UNION ALL SELECT 'stg_complaints', count(*) FROM stg_complaints
    UNION ALL SELECT 'int_complaints_enriched', count(*) FROM int_complaints_enriched
    UNION ALL SELECT 'dim_date', count(*) FROM dim_date
    UNION ALL SELECT 'dim_product', count(*) FROM dim_product
    UNION ALL SELECT 'dim_company', count(*) FROM dim_company
    UNION ALL SELECT 'dim_geography', count(*) FROM dim_geography
    UNION ALL SELECT 'dim_issue', count(*) FROM dim_issue
    UNION ALL SELECT 'fct_complaints', count(*) FROM fct_complaints
)
SELECT
    relation, row_count,
    (count(*) FILTER (status = 'pass'))::INT AS checks_passed,
    (count(*) FILTER (status = 'warn'))::INT AS checks_warned,
    (count(*) FILTER (status = 'error'))::INT AS checks_failed,
    'error' NOT IN (SELECT status FROM quality_report) AS run_ok
FROM sizes
LEFT JOIN quality_report ON model = relation
GROUP BY relation, row_count
