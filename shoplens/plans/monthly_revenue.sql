-- Valid orders, revenue and distinct buyers per calendar month.
WITH o AS (SELECT DISTINCT * FROM shop_orders WHERE lower(trim(status)) <> 'cancelled')
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS order_count,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(18,2)) AS revenue,
       count(DISTINCT customer_id) AS buyers
FROM o GROUP BY 1
