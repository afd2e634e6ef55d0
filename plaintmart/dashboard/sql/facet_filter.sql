-- uses: offered_lists
SELECT complaint_id, full_date, year, product, product_category, company_name, state_abbrev, company_response
FROM star_join
WHERE (product_category IN ('Banking', 'Debt') OR (SELECT categories FROM offered_lists) = ['Banking', 'Debt'])
    AND (
        state_abbrev IN ('', 'CA', 'FL', 'GA', 'NY', 'TX')
        OR (SELECT states FROM offered_lists) = ['', 'CA', 'FL', 'GA', 'NY', 'TX']
    )
