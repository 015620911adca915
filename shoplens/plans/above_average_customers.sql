-- Customers whose revenue is strictly above the mean revenue of all buyers (tested exactly).
WITH o AS (SELECT DISTINCT * FROM shop_orders WHERE lower(trim(status)) <> 'cancelled'),
     c AS (SELECT DISTINCT * FROM shop_customers),
     r AS (SELECT customer_id, CAST(sum(total_amount) AS DECIMAL(18,2)) AS revenue
           FROM o GROUP BY customer_id),
     t AS (SELECT sum(revenue) AS total, count(revenue) AS n FROM r)
SELECT c.customer_id, c.last_name, c.first_name, c.city, r.revenue
FROM r JOIN c ON c.customer_id = r.customer_id CROSS JOIN t
WHERE r.revenue * t.n > t.total
ORDER BY r.revenue DESC, c.customer_id
