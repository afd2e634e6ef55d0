-- uses: validate_exports
WITH sources AS (
    SELECT run_at, unnest(json_extract(CASE WHEN status = 'ok' THEN body END, '$[*]._source')) AS source
    FROM validate_exports
    JOIN api_exports USING (file_id, run_at)
),
members AS (
    SELECT run_at, unnest(json_keys(source)) AS member, unnest(json_type(source, '$.*')) AS kind FROM sources
)
SELECT
    member,
    CASE
        WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' WHEN kind = 'VARCHAR' THEN 'string' ELSE lower(kind)
    END
        AS json_type,
    count(*) AS hits,
    min(run_at) AS first_run,
    max(run_at) AS last_run,
    CASE
        WHEN member = 'complaint_what_happened' THEN 'consumer_complaint_narrative'
        WHEN member = 'company_response' THEN 'company_response_to_consumer'
        WHEN member = 'timely' THEN 'timely_response'
        WHEN member IN (
            'complaint_id', 'date_received', 'product', 'sub_product', 'issue', 'sub_issue', 'company_public_response',
            'company', 'state', 'zip_code', 'tags', 'consumer_consent_provided', 'submitted_via',
            'date_sent_to_company', 'consumer_disputed'
        ) THEN member
    END AS raw_column
FROM members
GROUP BY ALL
