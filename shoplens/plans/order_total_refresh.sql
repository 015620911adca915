-- Orders written by the total refresh and how many stored totals change.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
     l AS (SELECT DISTINCT * FROM order_lines),
     t AS (SELECT order_id, sum(quantity * unit_price) AS s FROM l GROUP BY order_id),
     x AS (SELECT o.total_amount AS stored, CAST(coalesce(t.s, 0) AS DECIMAL(10,2)) AS fresh
           FROM o LEFT JOIN t ON t.order_id = o.order_id)
SELECT count(*) AS order_count, count(*) FILTER (WHERE stored IS NULL OR stored <> fresh) AS changed_count FROM x
