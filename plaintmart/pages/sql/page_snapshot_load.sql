SELECT DISTINCT ON (url)
    url,
    ifnull(metadata.title, '') AS title,
    ifnull(markdown, '') AS markdown,
    TIMESTAMP '2026-08-31 06:00:00' AS scraped_at
FROM scrape_results
ORDER BY url, fetched_at DESC, fetch_id DESC
