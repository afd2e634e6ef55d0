-- uses: raw_parsed
SELECT
    * EXCLUDE (id, day, day_sent),
    CASE WHEN id IS NULL THEN 'bad_id' WHEN day IS NULL THEN 'bad_date' ELSE 'outside_calendar' END AS reason
FROM raw_parsed
WHERE id IS NULL OR day IS NULL OR day NOT BETWEEN DATE '2020-01-01' AND DATE '2026-08-31'
