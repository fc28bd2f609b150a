-- The active areas of depth 2 without descendants, numbered by id.
SELECT row_number() OVER (ORDER BY id) AS position, id AS area_id, name AS area_name
FROM legacy_areas a
WHERE active = 1
    AND rgt::BIGINT - lft IN (1, 2)
    AND (SELECT count(*) FROM legacy_areas e WHERE e.lft <= a.lft AND e.rgt >= a.rgt) = 2
