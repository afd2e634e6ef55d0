-- uses: stream_staging, day_source_rows
SELECT
    strftime(date_received, '%Y-%m') AS period,
    product_category,
    count(*) AS complaint_count,
    count(*) FILTER (timely_response) AS timely_count,
    count(*) FILTER (consumer_disputed) AS disputed_count
FROM stream_staging
SEMI JOIN day_source_rows USING (file_id, hit_index)
GROUP BY ALL
