-- Every real order line, in run 1 up to the middle of the id span and in run 2 above it.
SELECT
    id, order_id, product_id AS goods_id, unit_price AS goods_price, unit_price AS real_price,
    quantity AS goods_nums, swap_colors AS color, swap_colors_content AS color_content,
    if(id <= (min(id) OVER ()::HUGEINT + max(id) OVER ()) // 2000 * 1000, 1, 2) AS load_run
FROM legacy_order_items
WHERE id > 0
