-- uses: dim_date, stg_complaints
SELECT *, (SELECT count(*) FROM stg_complaints WHERE date_received = full_date) AS complaint_count
FROM dim_date
