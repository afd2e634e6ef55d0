-- The raw rows with their parsed id and their parsed days.
SELECT
    *,
    CASE WHEN regexp_full_match(complaint_id, '[ \t\n\v\f\r]*[+-]?[0-9]+[ \t\n\v\f\r]*')
        THEN try_cast(complaint_id AS BIGINT) END AS id,
    CASE WHEN regexp_matches(date_received, '^\d{4}-\d\d-\d\d') AND date_received >= '0001'
        THEN try_cast(left(date_received, 10) AS DATE) END AS day,
    CASE WHEN regexp_matches(date_sent_to_company, '^\d{4}-\d\d-\d\d') AND date_sent_to_company >= '0001'
        THEN try_cast(left(date_sent_to_company, 10) AS DATE) END AS day_sent
FROM raw_complaints
