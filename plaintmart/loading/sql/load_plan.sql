-- uses: load_window, day_source_rows
WITH days AS (
    SELECT unnest(generate_series(window_start, window_end, INTERVAL 1 DAY))::DATE AS load_day FROM load_window
),
counted AS (
    SELECT
        load_day,
        (SELECT count(*) FROM raw_parsed WHERE day = load_day) AS stored_rows,
        run_at,
        CASE WHEN run_at IS NOT NULL
            THEN (SELECT count(*) FROM day_source_rows AS s WHERE s.request_day = load_day) END AS source_rows,
        (
            SELECT count(DISTINCT v.run_at) FROM validate_exports AS v WHERE v.request_day = load_day
                AND NOT export_sound
        ) AS unsound_exports
    FROM days
    LEFT JOIN latest_sound_exports ON request_day = load_day
)
SELECT *, CASE WHEN source_rows > 0 THEN 'replace' WHEN source_rows = 0 THEN 'clear' ELSE 'keep' END AS action
FROM counted
