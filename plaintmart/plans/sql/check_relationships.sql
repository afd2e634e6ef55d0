-- uses: fact_after_load, dim_date, dim_product, dim_company, dim_geography, dim_issue
WITH parents (column_name, key_value) AS (
    SELECT 'date_key', strftime(day, '%Y%m%d')::INT
    FROM (SELECT unnest(generate_series(DATE '2020-01-01', max(date_received), INTERVAL 1 DAY)) AS day
        FROM stg_complaints)
    UNION ALL SELECT 'product_key', product_key FROM dim_product
    UNION ALL SELECT 'company_key', company_key FROM dim_company
    UNION ALL SELECT 'state_key', state_key FROM dim_geography
    UNION ALL SELECT 'issue_key', issue_key FROM dim_issue
)
SELECT column_name, key_value, complaint_id
FROM (UNPIVOT fact_after_load ON COLUMNS('_key$') INTO NAME column_name VALUE key_value)
ANTI JOIN parents USING (column_name, key_value)
