-- Every order under the lowest customer id that shares its buyer's e-mail.
WITH c AS (SELECT DISTINCT customer_id, lower(strip_accents(rtrim(email))) AS folded
           FROM shop_customers WHERE regexp_matches(email, '\S')),
     kept AS (SELECT customer_id AS account_id, min(customer_id) OVER (PARTITION BY folded) AS customer_id FROM c)
SELECT o.order_id, coalesce(k.customer_id, o.customer_id) AS customer_id, o.customer_id AS account_id,
       o.order_date, o.total_amount, o.status
FROM (SELECT DISTINCT * FROM shop_orders) o LEFT JOIN kept k ON k.account_id = o.customer_id
