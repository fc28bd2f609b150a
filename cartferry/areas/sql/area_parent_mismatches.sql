-- The areas whose parent is not the tightest area that strictly encloses them.
SELECT
    a.id AS area_id,
    coalesce(a.parent_id, 0) AS stated_parent_id,
    coalesce(first(e.id ORDER BY e.lft DESC, e.rgt, e.id), 0) AS implied_parent_id
FROM legacy_areas a LEFT JOIN legacy_areas e ON e.lft < a.lft AND e.rgt > a.rgt
WHERE a.lft IS NOT NULL AND a.rgt IS NOT NULL
GROUP BY a.id, a.parent_id
HAVING stated_parent_id <> implied_parent_id
