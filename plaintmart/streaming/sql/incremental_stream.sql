-- uses: day_source_rows
SELECT * FROM raw_complaints ANTI JOIN latest_sound_exports ON left(date_received, 10) = request_day::VARCHAR
UNION ALL
SELECT * EXCLUDE (file_id, hit_index, request_day, run_at) FROM day_source_rows
