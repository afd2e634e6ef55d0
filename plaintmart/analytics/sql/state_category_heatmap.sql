-- uses: calendar_complaints
SELECT
    date_trunc('week', date_received)::DATE AS week_start,
    state,
    count(*) FILTER (product_category = 'Lending') AS lending,
    count(*) FILTER (product_category = 'Cards') AS cards,
    count(*) FILTER (product_category = 'Banking') AS banking,
    count(*) FILTER (product_category = 'Debt') AS debt,
    count(*) FILTER (product_category = 'Other') AS other,
    count(*) AS total
FROM calendar_complaints
GROUP BY ALL
