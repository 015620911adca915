-- Customers, buyers and revenue per city group.
WITH o AS (SELECT DISTINCT * FROM shop_orders WHERE lower(trim(status)) <> 'cancelled'),
     c AS (SELECT DISTINCT * FROM shop_customers),
     r AS (SELECT customer_id, coalesce(sum(total_amount), 0) AS revenue FROM o GROUP BY customer_id)
SELECT min(c.city) AS city, count(*) AS customers, count(r.customer_id) AS buyers,
       CAST(coalesce(sum(r.revenue), 0) AS DECIMAL(18,2)) AS revenue
FROM c LEFT JOIN r ON r.customer_id = c.customer_id
GROUP BY lower(strip_accents(rtrim(c.city)))
