-- uses: stg_complaints
WITH markets AS (
    SELECT *, sum(population) OVER () AS residents FROM state_population WHERE population > 0
)
SELECT
    state, product,
    count(*) AS complaint_count,
    100000 * count(*) / population AS per_100k,
    100000 * sum(count(*)) OVER (PARTITION BY product) / residents AS national_per_100k,
    population * sum(count(*)) OVER (PARTITION BY product) / residents AS expected_count,
    (count(*) - expected_count) / sqrt(expected_count) AS z_score
FROM stg_complaints
JOIN markets USING (state)
WHERE product <> ''
GROUP BY state, product, population, residents
QUALIFY z_score > 2
