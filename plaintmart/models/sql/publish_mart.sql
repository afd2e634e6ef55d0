-- uses: fct_complaints
WITH keys AS (
    SELECT 'dim_date' AS table_name, date_key::BIGINT AS key FROM dim_date
    UNION ALL SELECT 'dim_product', product_key FROM dim_product
    UNION ALL SELECT 'dim_company', company_key FROM dim_company
    UNION ALL SELECT 'dim_geography', state_key FROM dim_geography
    UNION ALL SELECT 'dim_issue', issue_key FROM dim_issue
    UNION ALL SELECT 'fct_complaints', complaint_id FROM fct_complaints
),
links AS (
    SELECT 'dim_date' AS table_name, count(date_key) AS linked_facts FROM fct_complaints
    UNION ALL SELECT 'dim_product', count(product_key) FROM fct_complaints
    UNION ALL SELECT 'dim_company', count(company_key) FROM fct_complaints
    UNION ALL SELECT 'dim_geography', count(state_key) FROM fct_complaints
    UNION ALL SELECT 'dim_issue', count(issue_key) FROM fct_complaints
    UNION ALL
    SELECT 'fct_complaints', count(date_key + product_key + company_key + state_key + issue_key) FROM fct_complaints
)
SELECT
    table_name, count(key) AS row_count, count(DISTINCT key) AS distinct_keys,
    min(key) AS min_key, max(key) AS max_key, linked_facts
FROM links
LEFT JOIN keys USING (table_name)
GROUP BY table_name, linked_facts
