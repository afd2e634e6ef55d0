-- uses: star_join
SELECT product, count(*) AS complaint_count
FROM star_join
GROUP BY product
QUALIFY row_number() OVER (ORDER BY count(*) DESC, product NULLS LAST) <= 10
