-- Each product's five most similar products by the share of their orders that hold both.
WITH i AS (SELECT DISTINCT l.order_id, l.product_id
           FROM order_lines l JOIN shop_orders o ON o.order_id = l.order_id JOIN shop_products p ON p.product_id = l.product_id
           WHERE l.quantity > 0 AND lower(trim(o.status)) <> 'cancelled'),
     n AS (SELECT product_id, count(*) AS orders FROM i GROUP BY product_id),
     t AS (SELECT a.product_id, b.product_id AS other_product_id, count(*) AS together
           FROM i a JOIN i b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY ALL),
     s AS (SELECT t.*, together / (x.orders + y.orders - together) AS similarity
           FROM t JOIN n x ON x.product_id = t.product_id JOIN n y ON y.product_id = t.other_product_id)
SELECT product_id, CAST(row_number() OVER w AS INTEGER) AS rank, other_product_id, together, similarity
FROM s
WINDOW w AS (PARTITION BY product_id ORDER BY similarity DESC, other_product_id)
QUALIFY row_number() OVER w <= 5
