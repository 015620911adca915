-- Products whose category exists, with the category name.
SELECT p.product_id, p.name, p.brand, p.price, cat.name AS category
FROM shop_products p JOIN product_categories cat ON cat.category_id = p.category_id
