-- The accounts whose email a lower id holds, and the rows that point at them.
WITH keyed AS (
    SELECT id, lower(rtrim(email, ' ')) AS email_key, min(id) OVER (PARTITION BY email_key) AS survivor_id
    FROM legacy_users
    WHERE id > 0 AND rtrim(email, ' ') <> ''
)
SELECT
    id AS user_id, survivor_id, email_key,
    (SELECT count(*) FROM legacy_orders t WHERE t.user_id = keyed.id) AS orders_moved,
    (SELECT count(*) FROM legacy_coupons t WHERE t.user_id = keyed.id) AS coupons_moved,
    (SELECT count(*) FROM legacy_comments t WHERE t.user_id = keyed.id) AS comments_moved
FROM keyed
WHERE id <> survivor_id
