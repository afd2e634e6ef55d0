-- uses: raw_parsed, keyed_hits
WITH candidates AS (
    SELECT * EXCLUDE (day, day_sent) FROM raw_parsed WHERE id IS NOT NULL
    UNION ALL BY NAME
    SELECT * EXCLUDE (request_day) FROM keyed_hits
)
SELECT
    * EXCLUDE (id, run_at, file_id, hit_index) REPLACE (id AS complaint_id),
    CASE count(file_id) OVER by_id
        WHEN 0 THEN 'kept' WHEN count(*) OVER by_id THEN 'inserted' ELSE 'updated'
    END AS action
FROM candidates
WINDOW by_id AS (PARTITION BY id)
QUALIFY 1 = row_number() OVER (
    PARTITION BY id
    ORDER BY
        run_at DESC, file_id DESC, hit_index DESC, date_received DESC, product DESC, sub_product DESC, issue DESC,
        sub_issue DESC, consumer_complaint_narrative DESC, company_public_response DESC, company DESC, state DESC,
        zip_code DESC, tags DESC, consumer_consent_provided DESC, submitted_via DESC, date_sent_to_company DESC,
        company_response_to_consumer DESC, timely_response DESC, consumer_disputed DESC
)
