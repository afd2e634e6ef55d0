-- uses: star_join
SELECT year, month, count(*) AS complaint_count, strftime(full_date, '%Y-%m') AS period FROM star_join GROUP BY ALL
