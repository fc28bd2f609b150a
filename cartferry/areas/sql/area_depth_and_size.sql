-- Each area's number of enclosing areas, and the descendants that its bounds leave room for.
SELECT
    id AS area_id,
    (SELECT count(*) FROM legacy_areas e WHERE e.lft <= a.lft AND e.rgt >= a.rgt) AS depth,
    floor((coalesce(rgt, 0)::BIGINT - coalesce(lft, 0) - 1) / 2)::BIGINT AS descendant_count
FROM legacy_areas a
