-- uses: check_not_null, check_unique, check_accepted_values
WITH failed AS (
    SELECT model, column_name, 'not_null' AS check_name FROM check_not_null
    UNION ALL SELECT model, column_name, 'unique' FROM check_unique
    UNION ALL SELECT model, column_name, 'accepted_values' FROM check_accepted_values
    UNION ALL
    SELECT model, column_name, check_name
    FROM checked_cells
    ANTI JOIN (SELECT column_name, value FROM checked_cells WHERE model LIKE 'dim%') USING (column_name, value)
    WHERE check_name = 'relationships' AND value IS NOT NULL
)
SELECT
    model, column_name, check_name, severity,
    count(failed.model) AS failures,
    if(count(failed.model) = 0, 'pass', severity) AS status
FROM declared_checks
LEFT JOIN failed USING (model, column_name, check_name)
GROUP BY model, column_name, check_name, severity
