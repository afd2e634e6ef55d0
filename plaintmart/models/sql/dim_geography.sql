-- uses: stg_complaints, listed_states
SELECT
    (rank() OVER (ORDER BY state))::INT AS state_key,
    state AS state_abbrev,
    ifnull(any_value(name), state) AS state_name,
    ifnull(any_value(region), 'Other') AS region
FROM stg_complaints
LEFT JOIN listed_states ON code = state
GROUP BY state
HAVING state IS NOT NULL
