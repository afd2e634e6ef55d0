-- uses: int_complaints_enriched
WITH counted AS (
    SELECT * FROM int_complaints_enriched WHERE date_received BETWEEN DATE '2020-01-01' AND DATE '2026-08-31'
),
weeks AS (
    SELECT monday::DATE AS week
    FROM generate_series(DATE '2020-01-06', DATE '2026-08-31', INTERVAL 7 DAY) AS mondays (monday)
    WHERE monday::DATE + 6 <= (SELECT max(date_received) FROM counted)
),
complained AS (
    SELECT state, product_category, week, count(*) AS complaints
    FROM counted JOIN weeks ON week = date_trunc('week', date_received) GROUP BY ALL
),
searched AS (
    SELECT state, product_category, week, sum(searches) AS searches
    FROM (SELECT DISTINCT * FROM search_demand) JOIN weeks ON week = date_trunc('week', search_day) GROUP BY ALL
),
markets AS (
    SELECT state, product_category FROM complained WHERE state <> ''
    INTERSECT SELECT state, product_category FROM searched
),
changes AS (
    SELECT
        state, product_category, week,
        ifnull(complaints, 0) - lag(ifnull(complaints, 0)) OVER by_week AS complaint_change,
        ifnull(searches, 0) - lag(ifnull(searches, 0)) OVER by_week AS search_change
    FROM markets
    CROSS JOIN weeks
    LEFT JOIN complained USING (state, product_category, week)
    LEFT JOIN searched USING (state, product_category, week)
    WINDOW by_week AS (PARTITION BY state, product_category ORDER BY week)
)
SELECT
    state, product_category, lag_weeks,
    count(earlier.complaint_change + later.search_change)::INT AS week_pairs,
    round(nullif(corr(earlier.complaint_change, later.search_change), 'NaN'::DOUBLE), 9) AS correlation
FROM (
    SELECT * REPLACE (week + 7 * lag_weeks AS week) FROM changes, (SELECT range::INT AS lag_weeks FROM range(14))
) AS earlier
LEFT JOIN changes AS later USING (state, product_category, week)
GROUP BY ALL
