-- uses: stg_complaints, dim_date, dim_product, dim_company, dim_geography, dim_issue
SELECT
    complaint_id, date_key, product_key, company_key, state_key, issue_key,
    submitted_via, timely_response, consumer_disputed, has_narrative, company_response
FROM (
    SELECT * REPLACE (ifnull(sub_product, 'Unknown') AS sub_product, ifnull(sub_issue, 'Unknown') AS sub_issue)
    FROM stg_complaints
)
LEFT JOIN dim_date ON full_date = date_received
LEFT JOIN dim_product USING (product, sub_product)
LEFT JOIN dim_company ON company_name = company
LEFT JOIN dim_geography ON state_abbrev = state
LEFT JOIN dim_issue USING (issue, sub_issue)
