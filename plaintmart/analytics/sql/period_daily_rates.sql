-- uses: calendar_complaints, product_categories, dim_date
WITH observed AS (
    SELECT full_date, if(is_covid_period, 'covid', if(is_rate_hike_period, 'rate_hike', 'other')) AS period
    FROM dim_date
    WHERE full_date <= (SELECT max(date_received) FROM calendar_complaints)
),
counts AS (
    SELECT
        *,
        (SELECT count(*)::INT FROM observed WHERE period = grid.period) AS days,
        (
            SELECT count(*)
            FROM calendar_complaints
            JOIN observed ON full_date = date_received
            WHERE period = grid.period AND product_category = grid.product_category
        ) AS complaint_count
    FROM (SELECT *, unnest(['covid', 'rate_hike', 'other']) AS period FROM product_categories) AS grid
),
rates AS (
    SELECT *, complaint_count / nullif(days, 0) AS per_day FROM counts
)
SELECT rates.*, rates.per_day / nullif(usual.per_day, 0) AS lift
FROM rates
JOIN rates AS usual ON usual.product_category = rates.product_category AND usual.period = 'other'
