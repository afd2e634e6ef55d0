WITH best AS (
    SELECT DISTINCT ON (url) url, ifnull(metadata.title, '') AS title, markdown, fetched_at AS scraped_at
    FROM scrape_results
    WHERE markdown <> ''
    ORDER BY url, fetched_at DESC, fetch_id DESC
),
supplied AS (
    SELECT * FROM best ANTI JOIN scraped_content AS stored ON stored.url = best.url
        AND stored.scraped_at > best.scraped_at
)
SELECT * FROM supplied
UNION ALL
SELECT * FROM scraped_content ANTI JOIN supplied USING (url)
