-- uses: export_hits
SELECT * EXCLUDE (request_day, run_at) FROM export_hits
