-- Customers without a valid order and all categories: which are deleted, and what blocks the others.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
     refs AS (SELECT 'shop_customers' AS table_name, 'shop_orders' AS child, customer_id AS row_id FROM o
              UNION ALL SELECT 'shop_customers', 'rfm_snapshots', customer_id FROM rfm_snapshots
              UNION ALL SELECT 'product_categories', 'shop_products', category_id FROM shop_products),
     asked AS (SELECT DISTINCT 'shop_customers' AS table_name, customer_id AS row_id FROM shop_customers
               WHERE customer_id NOT IN (SELECT customer_id FROM o WHERE lower(trim(status)) <> 'cancelled' AND customer_id IS NOT NULL)
               UNION ALL SELECT 'product_categories', category_id FROM product_categories)
SELECT a.table_name, a.row_id, count(r.child) = 0 AS deleted,
       coalesce(list_sort(list(DISTINCT r.child) FILTER (r.child IS NOT NULL)), CAST([] AS VARCHAR[])) AS blocked_by,
       count(r.child) AS reference_count
FROM asked a LEFT JOIN refs r ON r.table_name = a.table_name AND r.row_id = a.row_id
GROUP BY a.table_name, a.row_id
