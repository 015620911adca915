-- Units and revenue per city group (case, accents, trailing spaces folded) and product.
WITH o AS (SELECT DISTINCT * FROM shop_orders WHERE lower(trim(status)) <> 'cancelled'),
     l AS (SELECT DISTINCT * FROM order_lines),
     c AS (SELECT DISTINCT * FROM shop_customers),
     g AS (SELECT lower(strip_accents(rtrim(city))) AS k, min(city) AS city FROM c GROUP BY 1),
     s AS (SELECT lower(strip_accents(rtrim(c.city))) AS k, p.product_id, p.name AS product,
                  cat.name AS category, sum(l.quantity) AS units,
                  sum(l.quantity * l.unit_price) AS revenue
           FROM l
           JOIN o ON o.order_id = l.order_id
           JOIN c ON c.customer_id = o.customer_id
           JOIN shop_products p ON p.product_id = l.product_id
           JOIN product_categories cat ON cat.category_id = p.category_id
           GROUP BY 1, 2, 3, 4)
SELECT g.city, s.product_id, s.product, s.category, CAST(s.units AS BIGINT) AS units,
       CAST(s.revenue AS DECIMAL(18,2)) AS revenue
FROM s JOIN g ON g.k IS NOT DISTINCT FROM s.k
ORDER BY g.city, s.revenue DESC, s.product_id
