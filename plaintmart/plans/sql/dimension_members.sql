-- uses: dim_product, dim_company, dim_geography, dim_issue
SELECT 'dim_product' AS dimension, product AS member, sub_product AS sub_member, product_key AS key FROM dim_product
UNION ALL SELECT 'dim_company', company_name, '', company_key FROM dim_company
UNION ALL SELECT 'dim_geography', state_abbrev, '', state_key FROM dim_geography
UNION ALL SELECT 'dim_issue', issue, sub_issue, issue_key FROM dim_issue
