-- uses: calendar_complaints
WITH narratives AS (
    SELECT
        product_category,
        date_trunc('quarter', date_received)::DATE AS quarter_start,
        translate(consumer_complaint_narrative, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM calendar_complaints
    WHERE has_narrative
)
SELECT
    product_category, quarter_start, keyword,
    count(*) AS narratives,
    count(*) FILTER (regexp_matches(' ' || text || ' ', '[^a-z0-9]' || keyword || '[^a-z0-9]')) AS mentions,
    mentions / count(*) AS share
FROM (SELECT *, unnest(['rewards', 'interest rate', 'refinance', 'foreclosure', 'at work']) AS keyword FROM narratives)
GROUP BY product_category, quarter_start, keyword
