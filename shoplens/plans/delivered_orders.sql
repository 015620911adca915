-- Delivered orders above 50.00 of existing customers, newest first.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
     c AS (SELECT DISTINCT * FROM shop_customers)
SELECT o.order_id, o.customer_id, c.last_name, c.first_name, o.order_date, o.total_amount, o.status
FROM o JOIN c ON c.customer_id = o.customer_id
WHERE lower(trim(o.status)) = 'delivered' AND o.total_amount > 50.00
ORDER BY o.order_date DESC, o.order_id
