-- uses: page_snapshot_load
SELECT
    url,
    CASE
        WHEN stored.url IS NULL THEN 'added'
        WHEN fetched.url IS NULL THEN 'removed'
        WHEN fetched.markdown <> stored.markdown THEN if(fetched.markdown = '', 'emptied', 'edited')
        WHEN fetched.title <> stored.title THEN 'retitled'
        ELSE 'same'
    END AS change,
    length(stored.markdown)::INT AS old_chars,
    length(fetched.markdown)::INT AS new_chars
FROM scraped_content AS stored
FULL JOIN page_snapshot_load AS fetched USING (url)
