-- uses: calendar_complaints
SELECT *, if(per_100k IS NULL, NULL, rank() OVER (PARTITION BY year ORDER BY per_100k DESC))::INT AS rate_rank
FROM (
    SELECT
        state,
        year(date_received)::INT AS year,
        count(*) AS complaint_count,
        population,
        if(population > 0, 100000 * count(*) / population, NULL) AS per_100k
    FROM calendar_complaints
    LEFT JOIN state_population USING (state)
    WHERE state IS NOT NULL
    GROUP BY state, year, population
)
