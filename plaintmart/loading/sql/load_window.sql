-- uses: raw_parsed
SELECT
    max(day) AS latest_day,
    coalesce(max(day) - 7, DATE '2020-01-01') AS window_start,
    DATE '2026-08-31' AS window_end
FROM raw_parsed
