-- The lowest id and the size of each account's group, by following links until nothing is new.
WITH RECURSIVE contacts AS (
    SELECT id, unnest(['email', 'mobile']) AS kind, lower(rtrim(unnest([email, mobile]), ' ')) AS value
    FROM legacy_users
    WHERE id > 0
), links AS (
    SELECT id AS a, min(id) OVER (PARTITION BY kind, value) AS b FROM contacts WHERE value <> ''
), reached(origin, user_id) AS (
    SELECT id, id FROM legacy_users WHERE id > 0 AND id NOT IN (SELECT a FROM links WHERE b < a)
    UNION
    SELECT origin, b FROM reached JOIN (FROM links UNION SELECT b, a FROM links) ON a = user_id AND b > origin
)
SELECT user_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY user_id
