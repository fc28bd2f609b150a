-- The area ids behind each migrated order's place names.
WITH named AS (
    SELECT coalesce(parent_id, 0) AS parent, lower(rtrim(name, ' ')) AS key, min(id) AS id
    FROM legacy_areas
    GROUP BY ALL
), placed AS (
    SELECT o.*, p.id AS province_id, c.id AS city_id, d.id AS district_id
    FROM (FROM legacy_orders WHERE id > 0 AND items_total_price IS NOT NULL) o
    LEFT JOIN named p ON p.parent = 0 AND p.key = lower(rtrim(shipping_state, ' '))
    LEFT JOIN named c ON c.parent = nullif(p.id, 0) AND c.key = lower(rtrim(shipping_city, ' '))
    LEFT JOIN named d ON d.parent = nullif(c.id, 0) AND d.key = lower(rtrim(shipping_district, ' '))
)
SELECT
    id AS order_id, province_id, city_id, district_id,
    list_count([province_id, city_id, district_id])::INTEGER AS matched_levels
FROM placed
