-- uses: checked_cells
SELECT model, column_name, value::BIGINT AS value, count(*) AS n_records
FROM checked_cells
WHERE check_name = 'unique' AND value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
