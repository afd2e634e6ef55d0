WITH profiles AS (
    SELECT {
        'row_count': count(*),
        'null_count': count(*) - count(COLUMNS(*)),
        'blank_count': count(nullif(COLUMNS(*) = '', false)),
        'padded_count': count(nullif(regexp_matches(COLUMNS(*), '^ | $'), false)),
        'distinct_count': count(DISTINCT COLUMNS(*)),
        'max_length': max(length(COLUMNS(*)))::INT
    } AS "\0"
    FROM raw_complaints
)
SELECT column_name, unnest(profile) FROM (UNPIVOT profiles ON COLUMNS(*) INTO NAME column_name VALUE profile)
