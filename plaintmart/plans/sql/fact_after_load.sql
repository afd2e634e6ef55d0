-- uses: fct_complaints
-- reading: incremental_load as raw_complaints
SELECT * FROM fct_complaints
