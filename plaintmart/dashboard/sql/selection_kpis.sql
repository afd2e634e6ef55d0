-- uses: selected_rows
WITH by_category AS (
    SELECT
        selection_id, product_category,
        count(*) AS n, sum(consumer_disputed::INT) AS disputed, sum(timely_response::INT) AS timely
    FROM selected_rows
    GROUP BY ALL
)
SELECT
    selection_id,
    (categories IS NOT NULL)::INT + (years IS NOT NULL)::INT + (states IS NOT NULL)::INT AS active_filters,
    ifnull(sum(n), 0)::BIGINT AS total_complaints,
    floor(1000 * sum(disputed) / sum(n) + 0.5) / 10 AS pct_disputed,
    floor(1000 * sum(timely) / sum(n) + 0.5) / 10 AS pct_timely,
    if(count(n) = 0, 'N/A', first(product_category ORDER BY n DESC, product_category NULLS LAST)) AS top_category
FROM selection_filters
LEFT JOIN by_category USING (selection_id)
GROUP BY selection_id, active_filters
