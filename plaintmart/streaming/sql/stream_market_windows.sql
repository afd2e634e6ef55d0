-- uses: int_complaints_enriched
SELECT
    date_received - back::INT AS window_start,
    date_received - back::INT + 27 AS window_end,
    state, product_category,
    count(*) AS complaint_count,
    count(*) FILTER (consumer_disputed) AS disputed_count,
    count(*) FILTER (NOT timely_response) AS untimely_count
FROM (SELECT *, unnest(range(28)) AS back FROM int_complaints_enriched WHERE state <> '')
WHERE isodow(window_start) = 1
GROUP BY ALL
