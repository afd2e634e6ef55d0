-- uses: int_complaints_enriched
SELECT (rank() OVER (ORDER BY product, sub_product))::INT AS product_key, *
FROM (SELECT product, ifnull(sub_product, 'Unknown') AS sub_product, product_category
    FROM int_complaints_enriched GROUP BY ALL)
WHERE product IS NOT NULL
