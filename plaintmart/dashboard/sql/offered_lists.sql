-- uses: filter_options
SELECT
    list(value ORDER BY value) FILTER (facet = 'category') AS categories,
    list(try_cast(value AS INT) ORDER BY value) FILTER (facet = 'year') AS years,
    list(value ORDER BY value) FILTER (facet = 'state') AS states
FROM filter_options
