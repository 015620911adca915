-- Unknown order statuses and text longer than its declared length (in code points).
SELECT 'shop_orders' AS table_name, 'status' AS rule, order_id AS row_id FROM (SELECT DISTINCT * FROM shop_orders) WHERE status IS NOT NULL AND lower(trim(status)) NOT IN ('pending', 'shipped', 'delivered', 'cancelled')
UNION ALL
SELECT 'shop_customers', 'last_name', customer_id FROM (SELECT DISTINCT * FROM shop_customers) WHERE length(last_name) > 50
UNION ALL
SELECT 'shop_customers', 'first_name', customer_id FROM (SELECT DISTINCT * FROM shop_customers) WHERE length(first_name) > 50
UNION ALL
SELECT 'shop_customers', 'email', customer_id FROM (SELECT DISTINCT * FROM shop_customers) WHERE length(email) > 100
UNION ALL
SELECT 'shop_customers', 'phone', customer_id FROM (SELECT DISTINCT * FROM shop_customers) WHERE length(phone) > 20
UNION ALL
SELECT 'shop_customers', 'city', customer_id FROM (SELECT DISTINCT * FROM shop_customers) WHERE length(city) > 50
UNION ALL
SELECT 'shop_customers', 'postal_code', customer_id FROM (SELECT DISTINCT * FROM shop_customers) WHERE length(postal_code) > 10
UNION ALL
SELECT 'product_categories', 'name', category_id FROM (SELECT DISTINCT * FROM product_categories) WHERE length(name) > 50
UNION ALL
SELECT 'product_categories', 'description', category_id FROM (SELECT DISTINCT * FROM product_categories) WHERE length(description) > 255
UNION ALL
SELECT 'shop_products', 'name', product_id FROM (SELECT DISTINCT * FROM shop_products) WHERE length(name) > 100
UNION ALL
SELECT 'shop_products', 'brand', product_id FROM (SELECT DISTINCT * FROM shop_products) WHERE length(brand) > 50
