-- Rows breaking a range check (null passes).
SELECT 'shop_products' AS table_name, 'price' AS rule, product_id AS row_id FROM (SELECT DISTINCT * FROM shop_products) WHERE price < 0
UNION ALL
SELECT 'shop_products' AS table_name, 'stock' AS rule, product_id AS row_id FROM (SELECT DISTINCT * FROM shop_products) WHERE stock < 0
UNION ALL
SELECT 'shop_orders' AS table_name, 'total_amount' AS rule, order_id AS row_id FROM (SELECT DISTINCT * FROM shop_orders) WHERE total_amount < 0
UNION ALL
SELECT 'order_lines' AS table_name, 'quantity' AS rule, line_id AS row_id FROM (SELECT DISTINCT * FROM order_lines) WHERE quantity <= 0
UNION ALL
SELECT 'order_lines' AS table_name, 'unit_price' AS rule, line_id AS row_id FROM (SELECT DISTINCT * FROM order_lines) WHERE unit_price < 0
