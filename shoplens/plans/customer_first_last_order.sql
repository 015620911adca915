-- First and last valid order date, count and active span per buyer.
WITH o AS (SELECT DISTINCT * FROM shop_orders WHERE lower(trim(status)) <> 'cancelled')
SELECT customer_id, min(order_date) AS first_order, max(order_date) AS last_order,
       count(*) AS order_count,
       CAST(date_diff('day', min(order_date), max(order_date)) AS INTEGER) AS active_days
FROM o GROUP BY customer_id
