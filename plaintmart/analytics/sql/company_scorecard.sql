-- uses: star_join
SELECT
    company_name,
    count(*) AS complaint_count,
    floor(1000 * sum(timely_response::INT) / count(*) + 0.5) / 10 AS pct_timely,
    floor(1000 * sum(consumer_disputed::INT) / count(*) + 0.5) / 10 AS pct_disputed,
    floor(1000 * sum(has_narrative::INT) / count(*) + 0.5) / 10 AS pct_narrative,
    count(DISTINCT nullif(state_abbrev, '')) AS states,
    min(full_date) AS first_date,
    max(full_date) AS last_date,
    first(product ORDER BY of_product DESC, product) FILTER (product <> '') AS top_product
FROM (SELECT *, count(*) OVER (PARTITION BY company_name, product) AS of_product FROM star_join)
WHERE company_name IS NOT NULL
GROUP BY company_name
