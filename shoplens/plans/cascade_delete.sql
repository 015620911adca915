-- Lines surviving the deletion of every cancelled order.
WITH l AS (SELECT DISTINCT * FROM order_lines),
     d AS (SELECT DISTINCT order_id FROM shop_orders WHERE lower(trim(status)) = 'cancelled')
SELECT l.* FROM l WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.order_id = l.order_id)
