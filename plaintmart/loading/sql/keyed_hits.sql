-- The hits with a usable id.
-- uses: export_hits
SELECT *, try_cast(complaint_id AS BIGINT) AS id
FROM export_hits
WHERE regexp_full_match(complaint_id, '[ \t\n\v\f\r]*[+-]?[0-9]+[ \t\n\v\f\r]*') AND id IS NOT NULL
