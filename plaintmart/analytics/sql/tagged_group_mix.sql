-- uses: raw_parsed
WITH tagged AS (
    SELECT
        unnest(list_distinct(list_transform(split(tags, ','), lambda piece: trim(piece, ' ')))) AS tag,
        product,
        count(*) OVER (PARTITION BY product) / count(*) OVER () AS overall_share
    FROM raw_parsed
    WHERE id IS NOT NULL AND product <> ''
)
SELECT
    tag, product,
    count(*) AS complaint_count,
    count(*) / sum(count(*)) OVER (PARTITION BY tag) AS group_share,
    overall_share,
    group_share / overall_share AS lift
FROM tagged
WHERE tag <> ''
GROUP BY tag, product, overall_share
