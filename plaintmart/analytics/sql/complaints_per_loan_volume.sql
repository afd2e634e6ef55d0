-- uses: stg_complaints
WITH counted AS (
    SELECT
        *,
        (SELECT count(*) FROM stg_complaints WHERE company = lent.company AND year(date_received) = report_year)
            AS complaint_count
    FROM (
        SELECT company, report_year, sum(loan_volume_usd)::BIGINT AS loan_volume_usd
        FROM (SELECT DISTINCT * FROM company_volumes)
        GROUP BY ALL
    ) AS lent
),
rates AS (
    SELECT *, if(loan_volume_usd > 0, 1000000000 * complaint_count / loan_volume_usd, NULL) AS per_billion FROM counted
)
SELECT
    *,
    if(per_billion IS NULL, NULL, rank() OVER (PARTITION BY report_year ORDER BY per_billion DESC))::INT AS year_rank
FROM rates
