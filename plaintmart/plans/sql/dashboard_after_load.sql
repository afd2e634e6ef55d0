-- uses: dashboard_refresh
-- reading: incremental_load as raw_complaints
SELECT * FROM dashboard_refresh
