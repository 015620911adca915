-- Orders with their total recomputed from their lines; 0.00 without lines.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
     l AS (SELECT DISTINCT * FROM order_lines),
     t AS (SELECT order_id, sum(quantity * unit_price) AS s FROM l GROUP BY order_id)
SELECT o.order_id, o.customer_id, o.order_date, CAST(coalesce(t.s, 0) AS DECIMAL(10,2)) AS total_amount, o.status
FROM o LEFT JOIN t ON t.order_id = o.order_id
