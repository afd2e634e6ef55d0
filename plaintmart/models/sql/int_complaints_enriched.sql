-- uses: stg_complaints
SELECT
    *,
    CASE
        WHEN regexp_matches(lower(product), 'mortgage|loan|payday|student|vehicle') THEN 'Lending'
        WHEN regexp_matches(lower(product), 'credit card|prepaid') THEN 'Cards'
        WHEN regexp_matches(lower(product), 'checking|saving|money transfer|bank') THEN 'Banking'
        WHEN regexp_matches(lower(product), 'debt|credit reporting|credit repair') THEN 'Debt'
        ELSE 'Other'
    END AS product_category
FROM stg_complaints
