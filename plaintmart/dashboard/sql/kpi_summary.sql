-- uses: star_join
SELECT
    count(*) AS total_complaints,
    floor(1000 * sum(consumer_disputed::INT) / count(*) + 0.5) / 10 AS pct_disputed,
    floor(1000 * sum(timely_response::INT) / count(*) + 0.5) / 10 AS pct_timely
FROM star_join
