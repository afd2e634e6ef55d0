-- uses: raw_parsed
SELECT * EXCLUDE (id, day, day_sent)
FROM raw_parsed
WHERE day IS NULL OR day NOT BETWEEN DATE '2023-01-15' AND DATE '2023-04-10'
