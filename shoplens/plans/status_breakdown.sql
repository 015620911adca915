-- Order count and amount per normalised status.
WITH o AS (SELECT DISTINCT * FROM shop_orders)
SELECT lower(trim(status)) AS status, count(*) AS order_count,
       CAST(sum(total_amount) AS DECIMAL(18,2)) AS amount
FROM o GROUP BY 1
