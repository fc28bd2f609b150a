-- The accounts whose email a lower id owns.
SELECT
    id AS user_id, email, lower(rtrim(email, ' ')) AS email_key,
    min(id) OVER (PARTITION BY email_key) AS owner_id
FROM legacy_users
WHERE id > 0 AND email IS NOT NULL
QUALIFY id <> owner_id
