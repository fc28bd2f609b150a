-- Orders and amounts per day, before and after the shift to local time.
WITH dated AS (
    SELECT created_at::DATE AS old_day, (created_at + INTERVAL 8 HOUR)::DATE AS new_day, total_price
    FROM legacy_orders
    WHERE id > 0 AND items_total_price IS NOT NULL AND created_at IS NOT NULL
)
SELECT
    day,
    count(*) FILTER (old_day = day) AS old_orders,
    coalesce(sum(total_price) FILTER (old_day = day), 0)::DECIMAL(38, 2) AS old_amount,
    count(*) FILTER (new_day = day) AS new_orders,
    coalesce(sum(total_price) FILTER (new_day = day), 0)::DECIMAL(38, 2) AS new_amount,
    count(*) FILTER (new_day <> day) AS moved_out,
    count(*) FILTER (old_day <> day) AS moved_in
FROM (SELECT *, unnest(list_distinct([old_day, new_day])) AS day FROM dated)
GROUP BY day
