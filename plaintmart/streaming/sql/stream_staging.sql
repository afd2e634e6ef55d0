-- uses: raw_parsed
-- reading: map_api_fields as raw_complaints
SELECT
    file_id, hit_index,
    id AS complaint_id,
    day AS date_received,
    product, sub_product, issue, sub_issue, consumer_complaint_narrative, company_public_response,
    company, state, zip_code, submitted_via,
    company_response_to_consumer AS company_response,
    timely_response ILIKE 'yes' AS timely_response,
    consumer_disputed ILIKE 'yes' AS consumer_disputed,
    consumer_complaint_narrative <> '' AS has_narrative,
    CASE
        WHEN regexp_matches(lower(product), 'mortgage|loan|payday|student|vehicle') THEN 'Lending'
        WHEN regexp_matches(lower(product), 'credit card|prepaid') THEN 'Cards'
        WHEN regexp_matches(lower(product), 'checking|saving|money transfer|bank') THEN 'Banking'
        WHEN regexp_matches(lower(product), 'debt|credit reporting|credit repair') THEN 'Debt'
        ELSE 'Other'
    END AS product_category
FROM raw_parsed
WHERE id IS NOT NULL
