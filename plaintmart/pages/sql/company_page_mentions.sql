-- uses: stg_complaints, page_snapshot_load
WITH companies AS (
    SELECT
        regexp_extract_all(
            translate(company, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[\pL\p{Nd}]+'
        ) AS phrase,
        count(*) AS complaint_count
    FROM stg_complaints
    GROUP BY ALL
),
placed AS (
    SELECT url, title, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (
        SELECT url, title, regexp_extract_all(
            translate(markdown, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[\pL\p{Nd}]+'
        ) AS words
        FROM page_snapshot_load
    )
),
mentioned AS (
    SELECT phrase, url, title, complaint_count
    FROM (SELECT *, unnest(phrase) AS word, generate_subscripts(phrase, 1) AS nth FROM companies)
    JOIN placed USING (word)
    GROUP BY phrase, url, title, complaint_count, place - nth
    HAVING count(*) = len(phrase)
)
SELECT array_to_string(phrase, ' ') AS company_words, url, title, count(*) AS mentions, complaint_count
FROM mentioned
GROUP BY ALL
