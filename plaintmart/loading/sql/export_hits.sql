-- The hits of all ok files as raw text columns, with their origin.
-- uses: validate_exports
WITH hits AS (
    SELECT
        file_id, run_at, request_day,
        unnest(range(hit_count))::INT AS hit_index,
        unnest(json_extract(CASE WHEN status = 'ok' THEN body END, '$[*]._source')) AS source
    FROM validate_exports
    JOIN api_exports USING (file_id, run_at, request_day)
    WHERE status = 'ok'
),
texts AS (
    SELECT
        *,
        list_transform(
            json_extract(source, [
                'complaint_id', 'date_received', 'product', 'sub_product', 'issue', 'sub_issue',
                'complaint_what_happened', 'company_public_response', 'company', 'state', 'zip_code', 'tags',
                'consumer_consent_provided', 'submitted_via', 'date_sent_to_company', 'company_response',
                'timely', 'consumer_disputed'
            ]),
            lambda member: CASE
                WHEN member IS NULL OR member::VARCHAR IN ('null', 'false', '[]', '{}') THEN ''
                WHEN try_cast(member::VARCHAR AS DOUBLE) = 0 THEN ''
                WHEN member::VARCHAR = 'true' THEN 'True'
                ELSE member ->> '$'
            END
        ) AS text
    FROM hits
)
SELECT
    file_id, hit_index, request_day, run_at,
    text[1] AS complaint_id, text[2] AS date_received, text[3] AS product, text[4] AS sub_product,
    text[5] AS issue, text[6] AS sub_issue, text[7] AS consumer_complaint_narrative,
    text[8] AS company_public_response, text[9] AS company, text[10] AS state, text[11] AS zip_code,
    text[12] AS tags, text[13] AS consumer_consent_provided, text[14] AS submitted_via,
    text[15] AS date_sent_to_company, text[16] AS company_response_to_consumer,
    text[17] AS timely_response, text[18] AS consumer_disputed
FROM texts
