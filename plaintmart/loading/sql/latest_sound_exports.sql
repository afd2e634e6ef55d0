-- uses: validate_exports
SELECT request_day, max(run_at) AS run_at FROM validate_exports WHERE export_sound GROUP BY request_day
