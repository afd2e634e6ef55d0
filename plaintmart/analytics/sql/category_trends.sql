-- uses: calendar_complaints, product_categories
WITH grid AS (
    SELECT *, unnest(generate_series(DATE '2020-01-01', DATE '2026-08-01', INTERVAL 1 MONTH))::DATE AS month_start
    FROM product_categories
),
counts AS (
    SELECT product_category, month_start, count(complaint_id) AS complaint_count
    FROM grid
    LEFT JOIN (SELECT *, date_trunc('month', date_received)::DATE AS month_start FROM calendar_complaints)
        USING (product_category, month_start)
    GROUP BY ALL
)
SELECT
    *,
    complaint_count - lag(complaint_count) OVER last_three AS month_change,
    ['down', 'flat', 'up'][sign(month_change) + 2] AS direction,
    if(count(*) OVER last_three = 3, avg(complaint_count) OVER last_three, NULL) AS moving_avg_3
FROM counts
WINDOW last_three AS (PARTITION BY product_category ORDER BY month_start ROWS 2 PRECEDING)
