-- The refund table before and after it is emptied.
SELECT
    'shop_refundment_doc' AS target_table, count(*) AS rows_before, 0::BIGINT AS rows_after,
    (SELECT string_agg(column_name, ',') FROM (DESCRIBE prior_shop_refund)) AS column_names
FROM prior_shop_refund
