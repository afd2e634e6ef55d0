-- uses: calendar_complaints
SELECT
    *,
    (sum(complaint_count) OVER (PARTITION BY company ORDER BY month_start RANGE INTERVAL 11 MONTH PRECEDING))::BIGINT
        AS trailing_12_count,
    (rank() OVER (PARTITION BY month_start ORDER BY complaint_count DESC))::INT AS month_rank
FROM (
    SELECT company, date_trunc('month', date_received)::DATE AS month_start, count(*) AS complaint_count
    FROM calendar_complaints
    WHERE company <> ''
    GROUP BY ALL
)
