-- uses: stg_complaints
SELECT company, issue, count(*) AS estimated_count, (sum(count(*)) OVER ())::BIGINT AS total_count
FROM stg_complaints
WHERE company <> '' AND issue <> ''
GROUP BY company, issue
QUALIFY estimated_count >= 0.005 * total_count
