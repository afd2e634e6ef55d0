-- uses: star_join
SELECT
    company_response,
    count(*) AS complaint_count,
    floor(1000 * sum(timely_response::INT) / count(*) + 0.5) / 10 AS timely_rate
FROM star_join
GROUP BY company_response
HAVING company_response IS NOT NULL
QUALIFY row_number() OVER (ORDER BY count(*) DESC, company_response) <= 10
