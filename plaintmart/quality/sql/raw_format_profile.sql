-- uses: raw_parsed
WITH cells (column_name, shape, is_accepted) AS (
    SELECT 'complaint_id', regexp_replace(complaint_id, '[0-9]', '9', 'g'), id IS NOT NULL FROM raw_parsed
    UNION ALL SELECT 'date_received', regexp_replace(date_received, '[0-9]', '9', 'g'), day IS NOT NULL FROM raw_parsed
    UNION ALL SELECT 'timely_response', timely_response, timely_response ILIKE 'yes' FROM raw_parsed
    UNION ALL SELECT 'consumer_disputed', consumer_disputed, consumer_disputed ILIKE 'yes' FROM raw_parsed
    UNION ALL
    SELECT 'consumer_complaint_narrative', if(regexp_matches(text, '[^ ]'), 'text', text[1]), text <> ''
    FROM (SELECT consumer_complaint_narrative AS text FROM raw_parsed)
)
SELECT column_name, shape, count(*) AS row_count, count(*) FILTER (is_accepted) AS accepted_count
FROM cells
GROUP BY ALL
