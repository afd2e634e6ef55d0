-- uses: load_window, day_source_rows
WITH replaced AS (
    SELECT request_day FROM latest_sound_exports JOIN load_window ON request_day BETWEEN window_start AND window_end
)
SELECT * EXCLUDE (id, day, day_sent) FROM raw_parsed ANTI JOIN replaced ON day = request_day
UNION ALL
SELECT * EXCLUDE (file_id, hit_index, request_day, run_at) FROM day_source_rows SEMI JOIN replaced USING (request_day)
