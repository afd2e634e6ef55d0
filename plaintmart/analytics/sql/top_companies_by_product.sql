-- uses: stg_complaints
SELECT
    product,
    (rank() OVER leaders)::INT AS position,
    company,
    count(*) AS complaint_count,
    count(*) / sum(count(*)) OVER (PARTITION BY product) AS share,
    sum(count(*)) OVER leaders / sum(count(*)) OVER (PARTITION BY product) AS cumulative_share
FROM stg_complaints
WHERE product <> '' AND company <> ''
GROUP BY product, company
WINDOW leaders AS (PARTITION BY product ORDER BY count(*) DESC, company)
QUALIFY position <= 5
