-- uses: int_complaints_enriched, product_categories
WITH grid AS (
    SELECT *, unnest(generate_series(DATE '2020-01-01', DATE '2026-04-01', INTERVAL 3 MONTH))::DATE AS quarter_start
    FROM (
        SELECT *, unnest((SELECT list(product_category) FROM product_categories)) AS product_category
        FROM state_population
        WHERE population > 0
    )
),
counts AS (
    SELECT
        *,
        (
            SELECT count(*)
            FROM int_complaints_enriched
            WHERE state = grid.state AND product_category = grid.product_category
                AND date_trunc('quarter', date_received) = quarter_start
        ) AS complaint_count,
        (
            SELECT ifnull(sum(searches), 0)::BIGINT
            FROM (SELECT DISTINCT ON (line_id) * FROM search_demand)
            WHERE state = grid.state AND product_category = grid.product_category
                AND date_trunc('quarter', search_day) = quarter_start
        ) AS searches
    FROM grid
)
SELECT
    state, product_category, quarter_start, complaint_count,
    100000 * complaint_count / population AS per_100k,
    100000 * sum(complaint_count) OVER nation / sum(population) OVER nation AS baseline_per_100k,
    searches,
    per_100k > baseline_per_100k AS above_baseline,
    complaint_count > lag(complaint_count) OVER (PARTITION BY state, product_category ORDER BY quarter_start) AS rising,
    searches / population > sum(searches) OVER nation / sum(population) OVER nation AS high_intent,
    above_baseline AND rising AND high_intent AS raise_budget
FROM counts
WINDOW nation AS (PARTITION BY product_category, quarter_start)
QUALIFY quarter_start >= DATE '2020-04-01'
