-- uses: raw_parsed
SELECT
    submitted_via, year,
    len(delays) AS complaint_count,
    delays[(50 * len(delays) + 99) // 100] AS p50_days,
    delays[(90 * len(delays) + 99) // 100] AS p90_days,
    delays[(99 * len(delays) + 99) // 100] AS p99_days,
    delays[-1] AS max_days
FROM (
    SELECT submitted_via, year(day)::INT AS year, list_sort(list((day_sent - day)::INT)) AS delays
    FROM raw_parsed
    WHERE id IS NOT NULL AND day_sent >= day
    GROUP BY ALL
)
