-- uses: offered_lists
SELECT *
FROM star_join
WHERE (product_category IN ('Cards', 'Lending') OR (SELECT categories FROM offered_lists) = ['Cards', 'Lending'])
    AND (year BETWEEN 2021 AND 2024 OR (SELECT years FROM offered_lists) = [2021, 2022, 2023, 2024])
