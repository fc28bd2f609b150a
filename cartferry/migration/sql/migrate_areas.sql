-- Every area, with parent 0 for a root.
SELECT id AS area_id, coalesce(parent_id, 0) AS parent_id, lft, rgt, name AS area_name, active
FROM legacy_areas
