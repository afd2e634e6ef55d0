-- uses: calendar_complaints
WITH weeks AS (
    SELECT state, product_category, date_trunc('week', date_received)::DATE AS week, count(*) AS n
    FROM calendar_complaints
    WHERE state <> ''
    GROUP BY ALL
),
judged AS (
    SELECT
        *,
        (
            SELECT ifnull(sum(n), 0) / 8
            FROM weeks
            WHERE state = own.state AND product_category = own.product_category AND own.week - week BETWEEN 7 AND 56
        ) AS baseline
    FROM weeks AS own
),
spikes AS (
    SELECT *, week - 7 * (rank() OVER (PARTITION BY state, product_category ORDER BY week))::INT AS episode
    FROM judged
    WHERE week >= DATE '2020-03-02' AND n >= 3 AND n > 2 * baseline
)
SELECT
    state, product_category,
    min(week) AS first_week,
    max(week) AS last_week,
    sum(n)::BIGINT AS complaint_count,
    max(n) AS peak_count,
    first(baseline ORDER BY week) AS baseline
FROM spikes
GROUP BY state, product_category, episode
