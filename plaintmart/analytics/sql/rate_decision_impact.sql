-- uses: stg_complaints
WITH mortgages AS (
    SELECT
        state, date_received,
        min(date_received) OVER () AS first_day,
        max(date_received) OVER () AS last_day,
        unnest((SELECT list(decision) FROM rate_decisions AS decision), recursive := true)
    FROM stg_complaints
    WHERE product ILIKE '%mortgage%' AND state <> '' AND date_received IS NOT NULL
)
SELECT
    decided_on, state, change_bp,
    count(*) FILTER (date_received - decided_on BETWEEN -31 AND -1) AS before_count,
    count(*) FILTER (date_received - decided_on BETWEEN 30 AND 60) AS after_count,
    after_count / nullif(before_count, 0) AS lift,
    decided_on - 31 >= first_day AND decided_on + 60 <= last_day AS complete
FROM mortgages
GROUP BY decided_on, state, change_bp, first_day, last_day
