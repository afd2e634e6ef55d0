-- uses: export_hits, latest_sound_exports
SELECT *
FROM export_hits
SEMI JOIN latest_sound_exports USING (request_day, run_at)
WHERE left(date_received, 10) = request_day::VARCHAR
