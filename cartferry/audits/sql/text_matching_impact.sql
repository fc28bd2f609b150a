-- The groups of equal codes, emails and usernames under three ways of comparing text.
WITH texts(column_name, value) AS (
    SELECT 'coupon_string', coupon_string FROM legacy_coupons
    UNION ALL SELECT 'email', email FROM legacy_users
    UNION ALL SELECT 'username', username FROM legacy_users
), matchings(matching) AS (
    VALUES ('exact'), ('case'), ('accent')
), grouped AS (
    SELECT column_name, matching, count(*) AS size, count(DISTINCT value) AS spellings
    FROM texts, matchings
    WHERE value IS NOT NULL
    GROUP BY column_name, matching, CASE matching
        WHEN 'exact' THEN value
        WHEN 'case' THEN lower(rtrim(value, ' '))
        ELSE strip_accents(lower(rtrim(value, ' ')))
    END
)
SELECT
    column_name, matching, count(size) AS distinct_keys, count(*) FILTER (size > 1) AS shared_keys,
    coalesce(sum(size) FILTER (size > 1), 0)::BIGINT AS shared_rows,
    count(*) FILTER (spellings > 1) AS mixed_keys
FROM (SELECT unnest(['coupon_string', 'email', 'username']) AS column_name, matching FROM matchings)
LEFT JOIN grouped USING (column_name, matching)
GROUP BY column_name, matching
