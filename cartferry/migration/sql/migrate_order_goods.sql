-- Every real order line.
SELECT
    id, order_id, product_id AS goods_id, unit_price AS goods_price, unit_price AS real_price,
    quantity AS goods_nums, swap_colors AS color, swap_colors_content AS color_content
FROM legacy_order_items
WHERE id > 0
