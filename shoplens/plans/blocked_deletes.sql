-- Out-of-stock products that order lines still refer to, with their line count.
SELECT l.product_id, count(DISTINCT l.line_id) AS line_count
FROM order_lines l
WHERE l.product_id IN (SELECT product_id FROM shop_products WHERE stock = 0)
GROUP BY l.product_id
