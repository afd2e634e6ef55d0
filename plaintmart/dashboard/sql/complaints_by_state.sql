-- uses: star_join
SELECT state_abbrev, state_name, count(*) AS complaint_count FROM star_join GROUP BY ALL
