-- uses: raw_parsed
SELECT
    id AS complaint_id,
    day AS date_received,
    product, sub_product, issue, sub_issue, consumer_complaint_narrative, company_public_response,
    company, state, zip_code, submitted_via,
    company_response_to_consumer AS company_response,
    coalesce(timely_response ILIKE 'yes', false) AS timely_response,
    coalesce(consumer_disputed ILIKE 'yes', false) AS consumer_disputed,
    coalesce(consumer_complaint_narrative <> '', false) AS has_narrative
FROM raw_parsed
WHERE id IS NOT NULL
