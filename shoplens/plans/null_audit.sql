-- Null count of every required column of the shop tables (copies counted once).
SELECT 'shop_customers' AS table_name, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS violations FROM (SELECT DISTINCT * FROM shop_customers)
UNION ALL
SELECT 'shop_customers' AS table_name, 'last_name' AS column_name, count(*) FILTER (WHERE last_name IS NULL) AS violations FROM (SELECT DISTINCT * FROM shop_customers)
UNION ALL
SELECT 'shop_customers' AS table_name, 'first_name' AS column_name, count(*) FILTER (WHERE first_name IS NULL) AS violations FROM (SELECT DISTINCT * FROM shop_customers)
UNION ALL
SELECT 'shop_customers' AS table_name, 'email' AS column_name, count(*) FILTER (WHERE email IS NULL) AS violations FROM (SELECT DISTINCT * FROM shop_customers)
UNION ALL
SELECT 'shop_customers' AS table_name, 'city' AS column_name, count(*) FILTER (WHERE city IS NULL) AS violations FROM (SELECT DISTINCT * FROM shop_customers)
UNION ALL
SELECT 'shop_customers' AS table_name, 'signup_date' AS column_name, count(*) FILTER (WHERE signup_date IS NULL) AS violations FROM (SELECT DISTINCT * FROM shop_customers)
UNION ALL
SELECT 'product_categories' AS table_name, 'category_id' AS column_name, count(*) FILTER (WHERE category_id IS NULL) AS violations FROM (SELECT DISTINCT * FROM product_categories)
UNION ALL
SELECT 'product_categories' AS table_name, 'name' AS column_name, count(*) FILTER (WHERE name IS NULL) AS violations FROM (SELECT DISTINCT * FROM product_categories)
UNION ALL
SELECT 'shop_products' AS table_name, 'product_id' AS column_name, count(*) FILTER (WHERE product_id IS NULL) AS violations FROM (SELECT DISTINCT * FROM shop_products)
UNION ALL
SELECT 'shop_products' AS table_name, 'name' AS column_name, count(*) FILTER (WHERE name IS NULL) AS violations FROM (SELECT DISTINCT * FROM shop_products)
UNION ALL
SELECT 'shop_products' AS table_name, 'category_id' AS column_name, count(*) FILTER (WHERE category_id IS NULL) AS violations FROM (SELECT DISTINCT * FROM shop_products)
UNION ALL
SELECT 'shop_products' AS table_name, 'price' AS column_name, count(*) FILTER (WHERE price IS NULL) AS violations FROM (SELECT DISTINCT * FROM shop_products)
UNION ALL
SELECT 'shop_products' AS table_name, 'stock' AS column_name, count(*) FILTER (WHERE stock IS NULL) AS violations FROM (SELECT DISTINCT * FROM shop_products)
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS violations FROM (SELECT DISTINCT * FROM shop_orders)
UNION ALL
SELECT 'shop_orders' AS table_name, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS violations FROM (SELECT DISTINCT * FROM shop_orders)
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_date' AS column_name, count(*) FILTER (WHERE order_date IS NULL) AS violations FROM (SELECT DISTINCT * FROM shop_orders)
UNION ALL
SELECT 'shop_orders' AS table_name, 'total_amount' AS column_name, count(*) FILTER (WHERE total_amount IS NULL) AS violations FROM (SELECT DISTINCT * FROM shop_orders)
UNION ALL
SELECT 'shop_orders' AS table_name, 'status' AS column_name, count(*) FILTER (WHERE status IS NULL) AS violations FROM (SELECT DISTINCT * FROM shop_orders)
UNION ALL
SELECT 'order_lines' AS table_name, 'line_id' AS column_name, count(*) FILTER (WHERE line_id IS NULL) AS violations FROM (SELECT DISTINCT * FROM order_lines)
UNION ALL
SELECT 'order_lines' AS table_name, 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS violations FROM (SELECT DISTINCT * FROM order_lines)
UNION ALL
SELECT 'order_lines' AS table_name, 'product_id' AS column_name, count(*) FILTER (WHERE product_id IS NULL) AS violations FROM (SELECT DISTINCT * FROM order_lines)
UNION ALL
SELECT 'order_lines' AS table_name, 'quantity' AS column_name, count(*) FILTER (WHERE quantity IS NULL) AS violations FROM (SELECT DISTINCT * FROM order_lines)
UNION ALL
SELECT 'order_lines' AS table_name, 'unit_price' AS column_name, count(*) FILTER (WHERE unit_price IS NULL) AS violations FROM (SELECT DISTINCT * FROM order_lines)
