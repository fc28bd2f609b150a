-- Orders, buyers and amounts of every area that an order matches.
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
), visits AS (
    SELECT province_id AS area_id, 1 AS level, city_id IS NULL AS is_direct, user_id, total_price FROM placed
    UNION ALL SELECT city_id, 2, district_id IS NULL, user_id, total_price FROM placed
    UNION ALL SELECT district_id, 3, true, user_id, total_price FROM placed
)
SELECT
    area_id, level, active, count(*) AS order_count, count(*) FILTER (is_direct) AS direct_orders,
    count(DISTINCT user_id) AS buyer_count, coalesce(sum(total_price), 0)::DECIMAL(38, 2) AS order_amount
FROM visits JOIN legacy_areas ON id = area_id
GROUP BY area_id, level, active
