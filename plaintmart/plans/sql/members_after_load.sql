-- uses: dimension_members
-- reading: incremental_load as raw_complaints
SELECT * FROM dimension_members
