-- uses: page_snapshot_load
WITH counts AS (
    SELECT url, title, lower(word) AS word, count(*) AS t, count(*) OVER (PARTITION BY lower(word)) AS d
    FROM (SELECT url, title, unnest(regexp_extract_all(markdown, '[A-Za-z0-9]+')) AS word FROM page_snapshot_load)
    GROUP BY url, title, lower(word)
),
asked AS (
    SELECT question, unnest(split(question, ' ')) AS word
    FROM unnest(['mortgage refinance', 'card rewards interest', 'collection calls work']) AS questions (question)
),
scores AS (
    SELECT question, url, title, sum((1 + ln(t)) * ln(1 + (SELECT count(*) FROM page_snapshot_load) / d)) AS score
    FROM counts
    JOIN asked USING (word)
    GROUP BY question, url, title
)
SELECT question, (rank() OVER (PARTITION BY question ORDER BY round(score, 6) DESC, url))::INT AS position, url, title,
    score
FROM scores
QUALIFY position <= 10
