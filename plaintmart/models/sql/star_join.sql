-- uses: fct_complaints
SELECT
    complaint_id, submitted_via, timely_response, consumer_disputed, has_narrative, company_response,
    full_date, year, quarter, month, is_covid_period, is_rate_hike_period,
    product, sub_product, product_category, company_name, state_abbrev, state_name, region
FROM fct_complaints
LEFT JOIN dim_date USING (date_key)
LEFT JOIN dim_product USING (product_key)
LEFT JOIN dim_company USING (company_key)
LEFT JOIN dim_geography USING (state_key)
