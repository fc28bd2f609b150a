-- Each line of the export with its typed values, or the reason why it is rejected.
WITH split AS (
    SELECT line_no, [nullif(field, '\N') FOR field IN string_split(raw_line, chr(9))] AS f
    FROM legacy_comment_dump
), judged AS (
    SELECT *, CASE
        WHEN len(f) <> 8 THEN 'field_count'
        WHEN list_bool_or([
            n IS NOT NULL AND (NOT regexp_full_match(n, '-?[0-9]+') OR try_cast(n AS BIGINT) IS NULL)
            FOR n IN f[1:4]
        ]) OR list_bool_or([
            n IS NOT NULL AND (NOT regexp_full_match(n, '-?[0-9]+') OR try_cast(n AS TINYINT) IS NULL)
            FOR n IN f[6:7]
        ]) THEN 'bad_number'
        WHEN f[1] IS NULL THEN 'missing_id'
        WHEN f[8] <> '0000-00-00 00:00:00' AND (
            length(f[8]) <> 19 OR f[8] < '0001'
            OR strftime(try_cast(f[8] AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') IS DISTINCT FROM f[8]
        ) THEN 'bad_time'
    END AS reject_reason
    FROM split
)
SELECT
    line_no, v[1]::BIGINT AS id, v[2]::BIGINT AS user_id, v[3]::BIGINT AS product_id,
    v[4]::BIGINT AS order_item_id,
    if(v[5] = '', '', array_to_string([
        CASE token WHEN '\t' THEN chr(9) WHEN '\n' THEN chr(10) WHEN '\\' THEN '\' ELSE token END
        FOR token IN regexp_extract_all(v[5], '(?s)\\[tn\\]|.')
    ], '')) AS content,
    v[6]::TINYINT AS disabled, v[7]::TINYINT AS is_like, try_cast(v[8] AS TIMESTAMP) AS created_at,
    reject_reason
FROM (SELECT *, if(reject_reason IS NULL, f, NULL) AS v FROM judged)
