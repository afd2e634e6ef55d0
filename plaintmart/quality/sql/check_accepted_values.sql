-- uses: int_complaints_enriched, listed_states, product_categories
SELECT 'stg_complaints' AS model, 'state' AS column_name, state AS value, count(*) AS n_records
FROM stg_complaints
WHERE state NOT IN (SELECT code FROM listed_states)
GROUP BY state
UNION ALL
SELECT 'int_complaints_enriched', 'product_category', product_category, count(*)
FROM int_complaints_enriched
WHERE product_category NOT IN (SELECT product_category FROM product_categories)
GROUP BY product_category
