-- Each member's group and status, and how many of the three updates reach them.
SELECT
    id AS user_id,
    CASE lower(rtrim(user_type, ' ')) WHEN 'staff' THEN 5 WHEN 'partner' THEN 6 ELSE 4 END AS group_id,
    if(blocked_at IS NULL, 1, 3)::TINYINT AS status,
    (group_id <> 4)::INTEGER + (status = 3)::INTEGER AS updates_applied
FROM legacy_users
WHERE id > 0
