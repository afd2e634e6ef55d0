-- uses: checked_cells
SELECT model, column_name, severity, complaint_id FROM checked_cells WHERE check_name = 'not_null' AND value IS NULL
