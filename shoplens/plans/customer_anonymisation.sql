-- Customers, without the personal data of those inactive since 2023-07-01.
WITH c AS (SELECT DISTINCT * FROM shop_customers),
     m AS (SELECT *, signup_date < DATE '2023-07-01' AND customer_id NOT IN
                     (SELECT customer_id FROM shop_orders WHERE order_date >= DATE '2023-07-01') AS anonymised
           FROM c)
SELECT customer_id,
       CASE WHEN anonymised THEN 'anonymous' ELSE last_name END AS last_name,
       CASE WHEN anonymised THEN 'anonymous' ELSE first_name END AS first_name,
       CASE WHEN anonymised THEN customer_id || '@anonymous.invalid' ELSE email END AS email,
       CASE WHEN NOT anonymised THEN phone END AS phone, city,
       CASE WHEN NOT anonymised THEN postal_code END AS postal_code, signup_date, anonymised
FROM m
