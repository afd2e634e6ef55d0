-- uses: dimension_members, members_after_load
SELECT
    dimension, member, sub_member,
    earlier.key AS old_key,
    later.key AS new_key,
    CASE
        WHEN earlier.key = later.key THEN 'same'
        WHEN earlier.key <> later.key THEN 'renumbered'
        WHEN later.key IS NULL THEN 'removed'
        ELSE 'added'
    END AS change
FROM dimension_members AS earlier
FULL JOIN members_after_load AS later USING (dimension, member, sub_member)
