-- Every value of the models, as text, under each check on its column.
-- uses: declared_checks, int_complaints_enriched, fct_complaints
WITH model_rows AS (
    SELECT 'stg_complaints' AS model, to_json(r) AS cells FROM stg_complaints AS r
    UNION ALL SELECT 'int_complaints_enriched', to_json(r) FROM int_complaints_enriched AS r
    UNION ALL SELECT 'dim_date', to_json(r) FROM dim_date AS r
    UNION ALL SELECT 'dim_product', to_json(r) FROM dim_product AS r
    UNION ALL SELECT 'dim_company', to_json(r) FROM dim_company AS r
    UNION ALL SELECT 'dim_geography', to_json(r) FROM dim_geography AS r
    UNION ALL SELECT 'dim_issue', to_json(r) FROM dim_issue AS r
    UNION ALL SELECT 'fct_complaints', to_json(r) FROM fct_complaints AS r
)
SELECT declared_checks.*, cells ->> column_name AS value, (cells ->> 'complaint_id')::BIGINT AS complaint_id
FROM declared_checks
JOIN model_rows USING (model)
