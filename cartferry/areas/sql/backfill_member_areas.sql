-- The areas that begin each address, taking the longest name at each level in turn.
WITH named AS (
    SELECT id, coalesce(parent_id, 0) AS parent, nullif(replace(lower(name), ' ', ''), '') AS key
    FROM legacy_areas
), members AS (
    SELECT id AS user_id, replace(lower(address), ' ', '') AS rest FROM legacy_users WHERE id > 0
), provinces AS (
    SELECT DISTINCT ON (user_id) user_id, id AS province_id, m.rest[length(key) + 1:] AS rest
    FROM members m LEFT JOIN (FROM named WHERE parent = 0) ON starts_with(m.rest, key)
    ORDER BY length(key) DESC, id
), cities AS (
    SELECT DISTINCT ON (user_id) user_id, province_id, id AS city_id, m.rest[length(key) + 1:] AS rest
    FROM provinces m LEFT JOIN named ON parent = nullif(province_id, 0) AND starts_with(m.rest, key)
    ORDER BY length(key) DESC, id
)
SELECT DISTINCT ON (user_id) user_id, province_id, city_id, id AS district_id
FROM cities m LEFT JOIN named ON parent = nullif(city_id, 0) AND starts_with(m.rest, key)
ORDER BY length(key) DESC, id
