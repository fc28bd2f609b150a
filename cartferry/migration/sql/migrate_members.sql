-- The profile of every real account, with group, status and local times.
SELECT
    id AS user_id, name AS true_name, telephone, mobile, address AS contact_addr, qq, msn,
    try_cast(gender AS TINYINT) AS sex,
    birthday,
    CASE lower(rtrim(user_type, ' ')) WHEN 'staff' THEN 5 WHEN 'partner' THEN 6 ELSE 4 END AS group_id,
    integral AS point,
    zipcode AS zip,
    if(blocked_at IS NULL, 1, 3)::TINYINT AS status,
    if(created_at < '9999-12-31 16:00:00', created_at + INTERVAL 8 HOUR, NULL) AS "time",
    if(last_sign_in_at < '9999-12-31 16:00:00', last_sign_in_at + INTERVAL 8 HOUR, NULL) AS last_login
FROM legacy_users
WHERE id > 0
