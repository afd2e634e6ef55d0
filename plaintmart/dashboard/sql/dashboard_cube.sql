-- uses: star_join
SELECT
    grouping(product_category) = 1 AS all_categories,
    grouping(year) = 1 AS all_years,
    grouping(state_abbrev) = 1 AS all_states,
    product_category, year, state_abbrev,
    count(*) AS complaint_count,
    count(*) FILTER (consumer_disputed) AS disputed_count,
    count(*) FILTER (timely_response) AS timely_count
FROM star_join
GROUP BY CUBE (product_category, year, state_abbrev)
HAVING count(*) > 0
