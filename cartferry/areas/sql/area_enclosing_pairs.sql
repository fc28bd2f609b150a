-- Every area with each area that encloses it.
SELECT a.id AS area_id, e.id AS enclosing_id, e.name AS enclosing_name
FROM legacy_areas a JOIN legacy_areas e ON e.lft <= a.lft AND e.rgt >= a.rgt
