-- Stored rows and distinct keys of the five core tables.
SELECT 'shop_customers' AS table_name, count(*) AS row_count, count(DISTINCT customer_id) AS key_count FROM shop_customers
UNION ALL SELECT 'product_categories', count(*), count(DISTINCT category_id) FROM product_categories
UNION ALL SELECT 'shop_products', count(*), count(DISTINCT product_id) FROM shop_products
UNION ALL SELECT 'shop_orders', count(*), count(DISTINCT order_id) FROM shop_orders
UNION ALL SELECT 'order_lines', count(*), count(DISTINCT line_id) FROM order_lines
