-- Search term per catalog product: brand, a space, name, trimmed.
SELECT p.product_id, regexp_replace(concat_ws(' ', p.brand, p.name), '^\s+|\s+$', '', 'g') AS term
FROM shop_products p JOIN product_categories cat ON cat.category_id = p.category_id
