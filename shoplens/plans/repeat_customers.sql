-- Customers with more than three valid orders; mean basket rounded half away from zero, in exact cents.
WITH o AS (SELECT DISTINCT * FROM shop_orders WHERE lower(trim(status)) <> 'cancelled'),
     c AS (SELECT DISTINCT * FROM shop_customers),
     p AS (SELECT customer_id, count(*) AS order_count, sum(total_amount) AS total,
                  count(total_amount) AS priced,
                  CAST(sum(total_amount) * 100 AS BIGINT) AS cents
           FROM o GROUP BY customer_id HAVING count(*) > 3)
SELECT c.customer_id, c.last_name, c.first_name, p.order_count,
       CASE WHEN p.priced > 0 THEN
         CAST(CAST(sign(p.cents) * ((2 * abs(p.cents) + p.priced) // (2 * p.priced)) AS DECIMAL(20,0)) / 100
              AS DECIMAL(12,2))
       END AS avg_basket,
       CAST(p.total AS DECIMAL(18,2)) AS revenue
FROM p JOIN c ON c.customer_id = p.customer_id
ORDER BY avg_basket DESC, c.customer_id
