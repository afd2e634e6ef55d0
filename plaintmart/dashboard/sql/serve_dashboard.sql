-- uses: selected_rows, filter_options
WITH labelled AS (
    SELECT selection_id, timely_response, consumer_disputed, unnest([
        {'panel': 'kpi_summary', 'label': NULL},
        {'panel': 'top_category', 'label': product_category},
        {'panel': 'monthly_volume', 'label': strftime(full_date, '%Y-%m')},
        {'panel': 'top_products', 'label': product},
        {'panel': 'complaints_by_state', 'label': state_abbrev},
        {'panel': 'response_breakdown', 'label': company_response},
        {'panel': 'economic_period_volume', 'label': CASE
            WHEN is_covid_period THEN 'COVID Period (Mar 2020 – Jun 2021)'
            WHEN is_rate_hike_period THEN 'Rate Hike Period (Mar 2022 – Jul 2023)'
            ELSE 'Other Period'
        END}
    ], recursive := true)
    FROM selected_rows
),
counted AS (
    SELECT
        selection_id, panel, label,
        count(*) AS n, sum(timely_response::INT) AS timely, sum(consumer_disputed::INT) AS disputed
    FROM labelled
    WHERE panel <> 'response_breakdown' OR label IS NOT NULL
    GROUP BY ALL
    UNION ALL
    SELECT selection_id, unnest(['kpi_summary', 'top_category']), unnest([NULL, 'N/A']), 0, NULL, NULL
    FROM filter_selections
    ANTI JOIN selected_rows USING (selection_id)
)
SELECT
    selection_id,
    panel,
    (rank() OVER (
        PARTITION BY selection_id, panel ORDER BY if(panel = 'monthly_volume', 0, n) DESC, label NULLS LAST
    ))::INT AS position,
    label,
    n AS complaint_count,
    if(panel IN ('kpi_summary', 'response_breakdown'), floor(1000 * timely / n + 0.5) / 10, NULL) AS pct_timely,
    if(panel = 'kpi_summary', floor(1000 * disputed / n + 0.5) / 10, NULL) AS pct_disputed
FROM counted
QUALIFY position = 1
    OR panel IN ('top_products', 'response_breakdown') AND position <= 10
    OR panel IN ('monthly_volume', 'complaints_by_state', 'economic_period_volume')
UNION ALL
SELECT NULL, facet || '_options', position, value, NULL, NULL, NULL FROM filter_options
