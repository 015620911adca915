-- The ten existing customers with the highest revenue over valid orders.
WITH o AS (SELECT DISTINCT * FROM shop_orders WHERE lower(trim(status)) <> 'cancelled'),
     c AS (SELECT DISTINCT * FROM shop_customers),
     r AS (SELECT customer_id, count(*) AS order_count,
                  CAST(sum(total_amount) AS DECIMAL(18,2)) AS revenue
           FROM o GROUP BY customer_id)
SELECT c.customer_id, c.last_name, c.first_name, c.city, r.order_count, r.revenue
FROM r JOIN c ON c.customer_id = r.customer_id
ORDER BY r.revenue DESC NULLS LAST, c.customer_id
LIMIT 10
