-- The accounts with every value forced to fit, and how many were changed.
WITH coerced AS (
    SELECT
        id, left(coalesce(username, ''), 255) AS username,
        left(coalesce(encrypted_password, ''), 128) AS password,
        left(coalesce(password_salt, ''), 255) AS password_salt, left(qq, 255) AS qq,
        greatest(-128, least(127, coalesce(gender, 0)))::TINYINT AS sex
    FROM legacy_users
    WHERE id > 0
)
SELECT c.*, list_sum([
    c.username IS DISTINCT FROM u.username, c.password IS DISTINCT FROM u.encrypted_password,
    c.password_salt IS DISTINCT FROM u.password_salt, c.qq IS DISTINCT FROM u.qq,
    c.sex IS DISTINCT FROM u.gender
]::INTEGER[])::INTEGER AS warnings
FROM coerced c JOIN legacy_users u USING (id)
