SELECT * FROM (${viewers_per_product}) ORDER BY unique_view_count DESC, product_name NULLS LAST LIMIT 5
