SELECT
    strftime(day, '%Y%m%d')::INT AS date_key,
    day::DATE AS full_date,
    year(day)::INT AS year,
    quarter(day)::INT AS quarter,
    month(day)::INT AS month,
    monthname(day) AS month_name,
    week(day)::INT AS week_of_year,
    strftime(day, '%Y-%m') BETWEEN '2020-03' AND '2021-06' AS is_covid_period,
    strftime(day, '%Y-%m') BETWEEN '2022-03' AND '2023-07' AS is_rate_hike_period
FROM generate_series(DATE '2020-01-01', DATE '2026-08-31', INTERVAL 1 DAY) AS days (day)
