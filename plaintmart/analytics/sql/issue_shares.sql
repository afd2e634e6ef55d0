-- uses: stg_complaints
WITH taken AS (
    SELECT
        product, issue,
        ifnull(sub_issue, 'Unknown') AS sub_issue,
        count(*) OVER (PARTITION BY product, issue) AS of_issue,
        count(*) OVER (PARTITION BY product) AS of_product
    FROM stg_complaints
    WHERE product IS NOT NULL AND issue IS NOT NULL
),
counts AS (
    SELECT *, count(*) AS complaint_count FROM taken GROUP BY ALL
)
SELECT
    product, issue, sub_issue, complaint_count,
    complaint_count / of_issue AS share_of_issue,
    of_issue / of_product AS issue_share,
    (SELECT 1 + count(DISTINCT issue)::INT FROM counts WHERE product = own.product
        AND of_issue > own.of_issue) AS issue_rank
FROM counts AS own
