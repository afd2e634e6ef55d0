-- uses: stg_complaints
SELECT (rank() OVER (ORDER BY issue, sub_issue))::INT AS issue_key, *
FROM (SELECT issue, ifnull(sub_issue, 'Unknown') AS sub_issue FROM stg_complaints GROUP BY ALL)
WHERE issue IS NOT NULL
