WITH read AS (
    SELECT *, CASE WHEN json_valid(body) THEN body END::JSON AS document FROM api_exports
),
judged AS (
    SELECT
        *,
        CASE
            WHEN body IS NULL OR regexp_full_match(body, '[ \t\n\r]*') THEN 'no_body'
            WHEN document IS NULL THEN 'bad_json'
            WHEN json_type(document) = 'NULL' THEN 'empty'
            WHEN json_type(document) <> 'ARRAY' THEN 'not_array'
            WHEN json_array_length(document) = 0 THEN 'empty'
            WHEN len(list_filter(json_type(document, '$[*]._source'), lambda kind: kind = 'OBJECT'))
                < json_array_length(document) THEN 'bad_hit'
            ELSE 'ok'
        END AS status
    FROM read
)
SELECT
    file_id, run_at, request_day, status,
    CASE WHEN status IN ('ok', 'empty') THEN json_array_length(document)::INT END AS hit_count,
    bool_and(status IN ('ok', 'empty')) OVER (PARTITION BY run_at, request_day) AS export_sound
FROM judged
