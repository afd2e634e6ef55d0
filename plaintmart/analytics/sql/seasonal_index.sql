-- uses: stg_complaints
WITH yearly AS (
    SELECT product, quarter, count(*) FILTER (quarter(date_received) = quarter) AS in_quarter, count(*) AS in_year
    FROM (SELECT product, date_received, unnest([1, 2, 3, 4]) AS quarter FROM stg_complaints)
    WHERE product <> '' AND year(date_received) BETWEEN 2020 AND 2025
    GROUP BY product, quarter, year(date_received)
)
SELECT
    product, quarter,
    sum(in_quarter)::BIGINT AS complaint_count,
    count(*)::INT AS years,
    avg(4 * in_quarter / in_year) AS seasonal_index,
    rank() OVER (PARTITION BY product ORDER BY sum(in_quarter) DESC, quarter) = 1 AS is_peak
FROM yearly
GROUP BY product, quarter
