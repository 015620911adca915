-- Order totals and buyers' revenues that a DECIMAL(10,2) column cannot hold.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
     l AS (SELECT DISTINCT * FROM order_lines),
     a AS (SELECT 'shop_orders' AS table_name, 'total_amount' AS rule, order_id AS row_id,
                  sum(CAST(quantity AS DECIMAL(18,0)) * unit_price) AS amount
           FROM l WHERE order_id IN (SELECT order_id FROM o) GROUP BY order_id
           UNION ALL
           SELECT 'rfm_snapshots', 'monetary', customer_id, sum(total_amount)
           FROM o WHERE lower(trim(status)) <> 'cancelled' GROUP BY customer_id)
SELECT * FROM a WHERE abs(amount) > 99999999.99
