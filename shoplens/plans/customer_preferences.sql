-- Each customer's category and brand with the highest spend over valid orders.
WITH names AS (SELECT brand, min(brand) OVER (PARTITION BY lower(strip_accents(rtrim(brand)))) AS name
               FROM (SELECT DISTINCT brand FROM shop_products WHERE brand IS NOT NULL)),
     l AS (SELECT o.customer_id, c.category_id, c.name AS category, n.name AS brand, l.quantity * l.unit_price AS amount
           FROM (SELECT DISTINCT * FROM order_lines) l
           JOIN (SELECT DISTINCT * FROM shop_orders) o ON o.order_id = l.order_id AND lower(trim(o.status)) <> 'cancelled'
           JOIN shop_products p ON p.product_id = l.product_id
           JOIN product_categories c ON c.category_id = p.category_id
           LEFT JOIN names n ON n.brand = p.brand
           WHERE o.customer_id IN (SELECT customer_id FROM shop_customers)),
     cat AS (SELECT customer_id, category_id, category, sum(amount) AS spend FROM l GROUP BY customer_id, category_id, category
             QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY sum(amount) DESC, category_id) = 1),
     br AS (SELECT customer_id, brand, sum(amount) AS spend FROM l WHERE brand IS NOT NULL GROUP BY customer_id, brand
            QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY sum(amount) DESC, brand) = 1)
SELECT cat.customer_id, category_id, category, CAST(cat.spend AS DECIMAL(18,2)) AS category_spend,
       brand, CAST(br.spend AS DECIMAL(18,2)) AS brand_spend
FROM cat LEFT JOIN br ON br.customer_id = cat.customer_id
