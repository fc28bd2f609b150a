-- Each way in which an area's bounds break the nested set.
WITH bounded AS (
    SELECT * FROM legacy_areas WHERE lft IS NOT NULL AND rgt IS NOT NULL
), bounds AS (
    SELECT id, unnest([lft, rgt]) AS bound FROM bounded
)
SELECT id AS area_id, 'null_bound' AS fault FROM legacy_areas WHERE lft IS NULL OR rgt IS NULL
UNION
SELECT id, 'not_increasing' FROM bounded WHERE lft >= rgt
UNION
SELECT a.id, 'shared_bound' FROM bounds a JOIN bounds b ON a.bound = b.bound AND a.id <> b.id
UNION
SELECT unnest([a.id, b.id]), 'crossing'
FROM bounded a JOIN bounded b ON a.lft < b.lft AND b.lft < a.rgt AND a.rgt < b.rgt
UNION
SELECT id, 'wrong_size'
FROM bounded a
WHERE lft < rgt
    AND rgt::BIGINT - lft + 1 <> 2 * (SELECT count(*) FROM bounded b WHERE b.lft >= a.lft AND b.rgt <= a.rgt)
