-- uses: load_window, keyed_hits, day_source_rows
WITH sides AS (
    SELECT * EXCLUDE (day, day_sent), day AS request_day, 'stored' AS side FROM raw_parsed WHERE id IS NOT NULL
    UNION ALL BY NAME
    SELECT *, 'source' AS side FROM keyed_hits SEMI JOIN day_source_rows USING (file_id, hit_index)
),
ids AS (
    SELECT
        request_day,
        string_agg(DISTINCT side, ' ' ORDER BY side) AS seen,
        count(DISTINCT list_transform(
            [
                product, sub_product, issue, sub_issue, consumer_complaint_narrative, company_public_response, company,
                state, zip_code, tags, consumer_consent_provided, submitted_via, date_sent_to_company,
                company_response_to_consumer, timely_response, consumer_disputed
            ],
            lambda text: ifnull(text, '')
        )) AS versions
    FROM sides
    GROUP BY request_day, id
)
SELECT
    request_day,
    count(*) FILTER (seen = 'source') AS missing,
    count(*) FILTER (seen = 'stored') AS withdrawn,
    count(*) FILTER (seen = 'source stored' AND versions > 1) AS changed,
    count(*) FILTER (seen = 'source stored' AND versions = 1) AS unchanged,
    request_day BETWEEN (SELECT window_start FROM load_window) AND (SELECT window_end FROM load_window) AS in_window
FROM latest_sound_exports
LEFT JOIN ids USING (request_day)
GROUP BY request_day
