-- Child rows whose non-null foreign key matches no parent row.
SELECT 'shop_products' AS table_name, 'category_id' AS fk_column, product_id AS row_id, category_id AS missing_key FROM (SELECT DISTINCT * FROM shop_products) x WHERE category_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product_categories y WHERE y.category_id = x.category_id)
UNION ALL
SELECT 'shop_orders' AS table_name, 'customer_id' AS fk_column, order_id AS row_id, customer_id AS missing_key FROM (SELECT DISTINCT * FROM shop_orders) x WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_customers y WHERE y.customer_id = x.customer_id)
UNION ALL
SELECT 'order_lines' AS table_name, 'order_id' AS fk_column, line_id AS row_id, order_id AS missing_key FROM (SELECT DISTINCT * FROM order_lines) x WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders y WHERE y.order_id = x.order_id)
UNION ALL
SELECT 'order_lines' AS table_name, 'product_id' AS fk_column, line_id AS row_id, product_id AS missing_key FROM (SELECT DISTINCT * FROM order_lines) x WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_products y WHERE y.product_id = x.product_id)
UNION ALL
SELECT 'rfm_snapshots' AS table_name, 'customer_id' AS fk_column, rfm_id AS row_id, customer_id AS missing_key FROM (SELECT DISTINCT * FROM rfm_snapshots) x WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_customers y WHERE y.customer_id = x.customer_id)
