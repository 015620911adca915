-- Buyers, orders and revenue per signup-month cohort and order month (valid orders, existing customers).
WITH o AS (SELECT DISTINCT * FROM shop_orders WHERE lower(trim(status)) <> 'cancelled'),
     c AS (SELECT DISTINCT * FROM shop_customers)
SELECT CAST(date_trunc('month', c.signup_date) AS DATE) AS cohort,
       CAST(date_trunc('month', o.order_date) AS DATE) AS order_month,
       count(DISTINCT o.customer_id) AS buyers, count(*) AS order_count,
       CAST(coalesce(sum(o.total_amount), 0) AS DECIMAL(18,2)) AS revenue
FROM o JOIN c ON c.customer_id = o.customer_id
GROUP BY 1, 2
