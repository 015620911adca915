-- Units, revenue, products sold and orders per brand as stored, over lines of valid orders.
WITH o AS (SELECT DISTINCT * FROM shop_orders WHERE lower(trim(status)) <> 'cancelled'),
     l AS (SELECT DISTINCT * FROM order_lines)
SELECT p.brand, CAST(sum(l.quantity) AS BIGINT) AS units,
       CAST(sum(l.quantity * l.unit_price) AS DECIMAL(18,2)) AS revenue,
       count(DISTINCT l.product_id) AS product_count, count(DISTINCT l.order_id) AS order_count
FROM l JOIN o ON o.order_id = l.order_id JOIN shop_products p ON p.product_id = l.product_id
GROUP BY p.brand
