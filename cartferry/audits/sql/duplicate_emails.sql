-- The emails that two or more accounts share.
SELECT
    lower(rtrim(email, ' ')) AS email_key, count(*) AS user_count,
    min(id) AS first_user_id, max(id) AS last_user_id, count(DISTINCT email) AS spellings
FROM legacy_users
WHERE id > 0 AND email IS NOT NULL
GROUP BY email_key
HAVING count(*) > 1
