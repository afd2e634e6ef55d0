-- uses: star_join
SELECT
    if(
        is_covid_period,
        'COVID Period (Mar 2020 – Jun 2021)',
        if(is_rate_hike_period, 'Rate Hike Period (Mar 2022 – Jul 2023)', 'Other Period')
    ) AS period,
    count(*) AS complaint_count
FROM star_join
GROUP BY ALL
