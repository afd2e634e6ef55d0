-- uses: star_join
SELECT *, (rank() OVER (PARTITION BY facet ORDER BY value))::INT AS position
FROM (
    SELECT 'category' AS facet, product_category AS value FROM dim_product
    UNION SELECT 'year', year::VARCHAR FROM star_join WHERE year IS NOT NULL
    UNION SELECT 'state', state_abbrev FROM dim_geography
)
