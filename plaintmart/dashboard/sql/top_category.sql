-- uses: star_join
SELECT product_category, count(*) AS cnt FROM star_join GROUP BY ALL
UNION ALL
SELECT 'N/A', 0
ORDER BY cnt DESC, product_category NULLS LAST
LIMIT 1
