-- uses: int_complaints_enriched
SELECT
    product,
    count(*) AS complaint_count,
    product_category,
    concat_ws(
        ', ',
        if(regexp_matches(lower(product), 'credit card|prepaid'), nullif('Cards', product_category), NULL),
        if(regexp_matches(lower(product), 'checking|saving|money transfer|bank'), nullif('Banking', product_category),
            NULL),
        if(regexp_matches(lower(product), 'debt|credit reporting|credit repair'), nullif('Debt', product_category),
            NULL)
    ) AS overruled_categories
FROM int_complaints_enriched
GROUP BY product, product_category
