-- uses: int_complaints_enriched
SELECT * FROM int_complaints_enriched WHERE date_received BETWEEN DATE '2020-01-01' AND DATE '2026-08-31'
