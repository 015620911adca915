-- Key values counted more than once; unique text keys compared ignoring case, accents and trailing spaces.
SELECT 'shop_customers' AS table_name, 'customer_id' AS key_name, CAST(customer_id AS VARCHAR) AS key_value, count(*) AS occurrences FROM shop_customers GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'product_categories' AS table_name, 'category_id' AS key_name, CAST(category_id AS VARCHAR) AS key_value, count(*) AS occurrences FROM product_categories GROUP BY category_id HAVING count(*) > 1
UNION ALL
SELECT 'shop_products' AS table_name, 'product_id' AS key_name, CAST(product_id AS VARCHAR) AS key_value, count(*) AS occurrences FROM shop_products GROUP BY product_id HAVING count(*) > 1
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_id' AS key_name, CAST(order_id AS VARCHAR) AS key_value, count(*) AS occurrences FROM shop_orders GROUP BY order_id HAVING count(*) > 1
UNION ALL
SELECT 'order_lines' AS table_name, 'line_id' AS key_name, CAST(line_id AS VARCHAR) AS key_value, count(*) AS occurrences FROM order_lines GROUP BY line_id HAVING count(*) > 1
UNION ALL
SELECT 'rfm_snapshots' AS table_name, 'rfm_id' AS key_name, CAST(rfm_id AS VARCHAR) AS key_value, count(*) AS occurrences FROM rfm_snapshots GROUP BY rfm_id HAVING count(*) > 1
UNION ALL
SELECT 'rfm_snapshots', 'customer_id,snapshot_date', CAST(customer_id AS VARCHAR) || ',' || strftime(snapshot_date, '%Y-%m-%d'), count(*) FROM rfm_snapshots GROUP BY customer_id, snapshot_date HAVING count(*) > 1
UNION ALL
SELECT 'shop_customers', 'email', min(email), count(DISTINCT customer_id) FROM (SELECT DISTINCT * FROM shop_customers) WHERE email IS NOT NULL GROUP BY lower(strip_accents(rtrim(email))) HAVING count(DISTINCT customer_id) > 1
UNION ALL
SELECT 'product_categories', 'name', min(name), count(DISTINCT category_id) FROM product_categories WHERE name IS NOT NULL GROUP BY lower(strip_accents(rtrim(name))) HAVING count(DISTINCT category_id) > 1
