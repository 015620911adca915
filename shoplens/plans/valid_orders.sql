-- Every order that is not cancelled (status trimmed, lower-cased), one row per order id.
SELECT DISTINCT order_id, customer_id, order_date, total_amount, status
FROM shop_orders
WHERE lower(trim(status)) <> 'cancelled'
