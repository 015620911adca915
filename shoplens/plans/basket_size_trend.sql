-- Mean lines, units and stored amount per valid order, per calendar month (orders without lines count zero).
WITH o AS (SELECT DISTINCT * FROM shop_orders WHERE lower(trim(status)) <> 'cancelled'),
     l AS (SELECT DISTINCT * FROM order_lines),
     p AS (SELECT order_id, count(*) AS n_lines, sum(quantity) AS n_units FROM l GROUP BY order_id)
SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS month, count(*) AS order_count,
       avg(CAST(coalesce(p.n_lines, 0) AS DOUBLE)) AS avg_lines,
       avg(CAST(coalesce(p.n_units, 0) AS DOUBLE)) AS avg_units,
       avg(CAST(o.total_amount AS DOUBLE)) AS avg_amount
FROM o LEFT JOIN p ON p.order_id = o.order_id
GROUP BY 1
