SELECT * FROM (${views_per_product}) ORDER BY product_views DESC, product_name NULLS LAST LIMIT 5
