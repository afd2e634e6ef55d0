-- uses: selection_filters, star_join
SELECT selection_id, star_join.*
FROM selection_filters
JOIN star_join
    ON (categories IS NULL OR list_contains(categories, product_category))
    AND (years IS NULL OR list_contains(years, year))
    AND (states IS NULL OR list_contains(states, state_abbrev))
