-- uses: kpi_summary, top_category, monthly_volume, top_products, complaints_by_state
-- uses: response_breakdown, economic_period_volume
-- reading: lending_and_cards_rows as star_join
WITH panels (panel, label, complaint_count, pct_timely, pct_disputed) AS (
    SELECT 'kpi_summary', NULL::VARCHAR, total_complaints, pct_timely, pct_disputed FROM kpi_summary
    UNION ALL SELECT 'top_category', product_category, cnt, NULL, NULL FROM top_category
    UNION ALL SELECT 'monthly_volume', period, complaint_count, NULL, NULL FROM monthly_volume
    UNION ALL SELECT 'top_products', product, complaint_count, NULL, NULL FROM top_products
    UNION ALL SELECT 'complaints_by_state', state_abbrev, complaint_count, NULL, NULL FROM complaints_by_state
    UNION ALL SELECT 'response_breakdown', company_response, complaint_count, timely_rate, NULL FROM response_breakdown
    UNION ALL SELECT 'economic_period_volume', period, complaint_count, NULL, NULL FROM economic_period_volume
)
SELECT
    panel,
    if(
        panel = 'monthly_volume',
        rank() OVER (PARTITION BY panel ORDER BY label NULLS LAST),
        rank() OVER (PARTITION BY panel ORDER BY complaint_count DESC, label NULLS LAST)
    )::INT AS position,
    * EXCLUDE (panel)
FROM panels
