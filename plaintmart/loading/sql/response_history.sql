-- uses: keyed_hits
WITH observed AS (
    SELECT id, run_at, last(company_response_to_consumer ORDER BY file_id, hit_index) AS company_response
    FROM keyed_hits
    GROUP BY id, run_at
),
spells AS (
    SELECT
        *,
        rank() OVER (PARTITION BY id ORDER BY run_at)
            - rank() OVER (PARTITION BY id, company_response ORDER BY run_at) AS spell
    FROM observed
)
SELECT
    id AS complaint_id,
    (rank() OVER in_time)::INT AS version,
    company_response,
    min(run_at) AS valid_from,
    lead(min(run_at)) OVER in_time AS valid_to,
    count(*) AS observations
FROM spells
GROUP BY id, company_response, spell
WINDOW in_time AS (PARTITION BY id ORDER BY min(run_at))
