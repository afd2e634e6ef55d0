-- uses: dim_date, raw_parsed, day_source_rows
WITH missing AS (
    SELECT full_date, full_date - (row_number() OVER (ORDER BY full_date))::INT AS gap
    FROM dim_date
    ANTI JOIN raw_parsed ON day = full_date
    WHERE full_date <= (SELECT max(day) FROM raw_parsed)
)
SELECT
    min(full_date) AS gap_start,
    max(full_date) AS gap_end,
    count(*)::INT AS gap_days,
    (count(*) FILTER (full_date IN (SELECT request_day FROM day_source_rows)))::INT AS refillable_days
FROM missing
GROUP BY gap
