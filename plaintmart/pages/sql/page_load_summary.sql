-- uses: page_snapshot_load
SELECT url, length(markdown)::INT AS n_chars, left(title, 60) AS title_prefix, count(*) OVER () AS rows_loaded
FROM page_snapshot_load
