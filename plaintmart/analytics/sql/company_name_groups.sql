-- uses: stg_complaints
WITH RECURSIVE names AS (
    SELECT company, count(*) AS n, lower(regexp_replace(company, '[^A-Za-z0-9]', '', 'g')) AS form
    FROM stg_complaints
    WHERE company IS NOT NULL
    GROUP BY company
),
links AS (
    SELECT one.company, other.company AS linked
    FROM names AS one
    JOIN names AS other
        ON one.company = other.company
        OR (one.form = other.form AND one.form <> '')
        OR (least(length(one.form), length(other.form)) >= 10 AND levenshtein(one.form, other.form) = 1)
),
reached AS (
    SELECT company, linked FROM links
    UNION
    SELECT reached.company, links.linked FROM reached JOIN links ON links.company = reached.linked
)
SELECT
    own.company AS company_name,
    own.n AS complaint_count,
    first(fellow.company ORDER BY fellow.n DESC, fellow.company) AS group_name,
    count(*) AS group_size,
    sum(fellow.n)::BIGINT AS group_complaints
FROM reached
JOIN names AS own ON own.company = reached.company
JOIN names AS fellow ON fellow.company = reached.linked
GROUP BY ALL
