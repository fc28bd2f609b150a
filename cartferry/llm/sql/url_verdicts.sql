-- Each page's longest fitting site rule, or else the first pattern of unwanted pages that fits its canonical URL.
WITH parts AS (
    SELECT
        page_id,
        translate(
            regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
        regexp_extract(coalesce(url, ''), '://[^?#]*\??([^#]*)', 1) AS query
    FROM pages
), unescaped AS (
    SELECT page_id, [
        coalesce(array_to_string([
            if(regexp_full_match(piece, '(?i)%(2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E)'), url_decode(piece), piece)
            FOR piece IN regexp_extract_all(part, '%[0-9A-Fa-f]{2}|%|[^%]+')
        ], ''), '')
        FOR part IN [host, path, query]
    ] AS plain
    FROM parts
), canonical AS (
    SELECT
        page_id,
        translate(
            rtrim(regexp_replace(string_split(plain[1], '@')[-1], ':[0-9]*$', ''), '.'),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS host,
        list_reduce(string_split(plain[2], '/'), lambda kept, segment: CASE
            WHEN segment = '..' THEN regexp_replace(kept, '/[^/]*$', '')
            WHEN segment IN ('', '.') THEN kept
            ELSE kept || '/' || segment
        END) || if(string_split(plain[2], '/')[-1] IN ('', '.', '..'), '/', '') AS path,
        plain[3] AS query
    FROM unescaped
), sites(site, prefix, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
        ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), topics(place, topic, part, globs) AS (
    VALUES
        (1, 'gambling', 'host', '*casino* *poker* *jackpot* *-bets.* *.bets-* *betting*'),
        (2, 'adult', 'host', '*porn* *.adult-* *.adult.* *-adult.* *.xxx *.xxx.* *.xxx-*'),
        (3, 'pills', 'host', '*-pills.* *.pills-* *viagra*'),
        (4, 'spam', 'host', '*.spam-* *-spam.* *link-farm* *warez*'),
        (5, 'advertising', 'host', '*.ads.* *.ads-* *-ads.* *.adserver* *.adtrack* *.clicktrack*'),
        (6, 'download', 'path', '*.exe *.apk *.dmg *.msi *.iso *.torrent'),
        (7, 'account', 'path', '*/wp-login.php */wp-admin/* */login */logout */cart */checkout'),
        (8, 'session', 'query', '*&sessionid=* *&PHPSESSID=* *&jsessionid=* *&replytocom=*')
), patterns AS (
    SELECT place, topic, part, unnest(string_split(globs, ' ')) AS shape, generate_subscripts(string_split(globs, ' '), 1) AS turn
    FROM topics
), by_site AS (
    SELECT page_id, arg_max({'rule': site || prefix, 'verdict': verdict}, length(site || prefix)) AS best
    FROM parts JOIN sites ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
    GROUP BY page_id
), by_pattern AS (
    SELECT page_id, first(topic || ' ' || shape ORDER BY place, turn) AS pattern
    FROM canonical JOIN patterns
        ON (CASE part WHEN 'host' THEN '.' || host WHEN 'path' THEN path ELSE '&' || query END) GLOB shape
    GROUP BY page_id
)
SELECT
    page_id, host, path, best.rule AS rule,
    coalesce(best.verdict, if(pattern IS NULL, 'allow', 'block')) AS verdict,
    if(best IS NULL, pattern, NULL) AS pattern
FROM parts LEFT JOIN by_site USING (page_id) LEFT JOIN by_pattern USING (page_id)
