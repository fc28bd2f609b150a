-- The bounds of a depth-first walk: an area is entered before, and left after, all longer paths through it.
WITH RECURSIVE reached(id, path) AS (
    SELECT id, [id::HUGEINT] FROM legacy_areas WHERE coalesce(parent_id, 0) = 0
    UNION ALL
    SELECT a.id, list_append(path, a.id)
    FROM legacy_areas a JOIN reached ON nullif(a.parent_id, 0) = reached.id
), steps AS (
    SELECT id, row_number() OVER (ORDER BY step) AS number
    FROM (SELECT id, unnest([path, list_append(path, 1::HUGEINT << 64)]) AS step FROM reached)
)
SELECT id AS area_id, coalesce(parent_id, 0) AS parent_id, min(number) AS lft, max(number) AS rgt
FROM legacy_areas LEFT JOIN steps USING (id)
GROUP BY ALL
