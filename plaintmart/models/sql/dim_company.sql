-- uses: stg_complaints
SELECT (rank() OVER (ORDER BY company))::INT AS company_key, company AS company_name
FROM stg_complaints
GROUP BY company
HAVING company IS NOT NULL
