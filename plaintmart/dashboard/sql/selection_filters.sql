-- uses: offered_lists
WITH sets AS (
    SELECT selection_id, nullif(list_sort(list_distinct(COLUMNS(['categories', 'years', 'states']))), []) AS "\0"
    FROM filter_selections
)
SELECT
    selection_id,
    nullif(categories, (SELECT categories FROM offered_lists)) AS categories,
    nullif(years, (SELECT years FROM offered_lists)) AS years,
    nullif(states, (SELECT states FROM offered_lists)) AS states
FROM sets
