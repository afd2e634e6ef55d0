-- uses: stg_complaints
SELECT
    *,
    earlier_count / greatest(sum(earlier_count) OVER (), 1) AS earlier_share,
    recent_count / greatest(sum(recent_count) OVER (), 1) AS recent_share,
    if(earlier_count = 0, 'new',
        ['improving', 'steady', 'declining'][sign(recent_share - earlier_share) + 2]) AS verdict
FROM (
    SELECT
        company,
        count(*) FILTER (date_received < DATE '2025-08-01') AS earlier_count,
        count(*) FILTER (date_received >= DATE '2025-08-01') AS recent_count
    FROM stg_complaints
    WHERE company <> '' AND date_received BETWEEN DATE '2024-08-01' AND DATE '2026-07-31'
    GROUP BY company
)
