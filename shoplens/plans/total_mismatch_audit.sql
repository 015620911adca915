-- Orders whose stored total is null or differs from the sum of their lines.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
     l AS (SELECT DISTINCT * FROM order_lines),
     t AS (SELECT order_id, sum(quantity * unit_price) AS s FROM l GROUP BY order_id),
     x AS (SELECT o.order_id, o.total_amount AS stored_total,
                  CAST(coalesce(t.s, 0) AS DECIMAL(18,2)) AS line_total
           FROM o LEFT JOIN t ON t.order_id = o.order_id)
SELECT order_id, stored_total, line_total, CAST(stored_total - line_total AS DECIMAL(18,2)) AS difference
FROM x WHERE stored_total IS NULL OR stored_total <> line_total
