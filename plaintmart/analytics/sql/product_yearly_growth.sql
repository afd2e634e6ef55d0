-- uses: calendar_complaints
WITH counts AS (
    SELECT product, year::INT AS year, count(*) FILTER (year(date_received) = year) AS complaint_count
    FROM (SELECT product, date_received, unnest(range(2020, 2027)) AS year FROM calendar_complaints)
    GROUP BY ALL
)
SELECT
    *,
    lag(complaint_count) OVER (PARTITION BY product ORDER BY year) AS previous_count,
    100 * (complaint_count - previous_count) / nullif(previous_count, 0) AS growth_pct,
    100 * complaint_count / nullif(sum(complaint_count) OVER (PARTITION BY year), 0) AS share_pct
FROM counts
