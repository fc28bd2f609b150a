-- The credentials of every real account.
SELECT id, username, encrypted_password AS password, password_salt, email
FROM legacy_users
WHERE id > 0
