-- uses: surrogate_key_drift, fact_after_load
WITH stable AS (
    SELECT dimension, new_key, ifnull(
        old_key,
        count(old_key) OVER (PARTITION BY dimension) + rank() OVER (PARTITION BY dimension, change ORDER BY new_key)
    )::INT AS key
    FROM surrogate_key_drift
)
SELECT * REPLACE (
    (SELECT key FROM stable WHERE dimension = 'dim_product' AND new_key = product_key) AS product_key,
    (SELECT key FROM stable WHERE dimension = 'dim_company' AND new_key = company_key) AS company_key,
    (SELECT key FROM stable WHERE dimension = 'dim_geography' AND new_key = state_key) AS state_key,
    (SELECT key FROM stable WHERE dimension = 'dim_issue' AND new_key = issue_key) AS issue_key
)
FROM fact_after_load
