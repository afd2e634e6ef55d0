-- uses: day_source_rows
SELECT * EXCLUDE (file_id, hit_index)
FROM day_source_rows
WHERE request_day BETWEEN DATE '2026-07-10' AND DATE '2026-08-20'
