-- uses: stg_complaints, dim_geography
SELECT
    region, issue,
    count(*) AS complaint_count,
    count(*) FILTER (has_narrative) AS narrative_count,
    count(DISTINCT company) AS companies
FROM stg_complaints
LEFT JOIN dim_geography ON state_abbrev = state
WHERE date_received BETWEEN DATE '2022-03-01' AND DATE '2026-03-31'
GROUP BY region, issue
