-- uses: int_complaints_enriched
SELECT
    rule_id,
    complaints.state,
    date_trunc('week', date_received)::DATE AS week_start,
    complaints.product_category,
    count(*) AS complaint_count,
    100000 * count(*) / population AS per_100k
FROM int_complaints_enriched AS complaints
JOIN state_population USING (state)
JOIN alert_rules AS rules
    ON rules.product_category = complaints.product_category AND ifnull(rules.state = complaints.state, true)
WHERE date_received IS NOT NULL AND population > 0
GROUP BY rule_id, complaints.state, week_start, complaints.product_category, population, max_per_100k
HAVING per_100k > max_per_100k
