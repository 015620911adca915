-- The twenty products with the highest revenue over valid orders.
WITH o AS (SELECT DISTINCT * FROM shop_orders WHERE lower(trim(status)) <> 'cancelled'),
     l AS (SELECT DISTINCT * FROM order_lines),
     s AS (SELECT p.product_id, p.name, sum(l.quantity) AS units,
                  sum(l.quantity * l.unit_price) AS revenue
           FROM l JOIN o ON o.order_id = l.order_id
           JOIN shop_products p ON p.product_id = l.product_id
           GROUP BY p.product_id, p.name)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product_id) AS INTEGER) AS rank,
       product_id, name, CAST(units AS BIGINT) AS units, CAST(revenue AS DECIMAL(18,2)) AS revenue
FROM s
ORDER BY revenue DESC, product_id
LIMIT 20
