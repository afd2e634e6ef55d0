-- uses: day_source_rows
SELECT * EXCLUDE (file_id, hit_index, request_day, run_at)
FROM day_source_rows
WHERE request_day BETWEEN DATE '2020-01-01' AND DATE '2026-08-31'
