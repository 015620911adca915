-- Recency, frequency and monetary value for every customer as of 2026-07-01.
WITH o AS (SELECT DISTINCT * FROM shop_orders WHERE lower(trim(status)) <> 'cancelled'),
     c AS (SELECT DISTINCT * FROM shop_customers),
     m AS (SELECT customer_id, max(order_date) AS last_order, count(*) AS n, sum(total_amount) AS total
           FROM o GROUP BY customer_id)
SELECT c.customer_id, c.last_name, c.first_name, c.email,
       CAST(date_diff('day', m.last_order, DATE '2026-07-01') AS INTEGER) AS recency,
       CAST(coalesce(m.n, 0) AS INTEGER) AS frequency,
       CAST(coalesce(m.total, 0) AS DECIMAL(18,2)) AS monetary
FROM c LEFT JOIN m ON m.customer_id = c.customer_id
ORDER BY monetary DESC, c.customer_id
