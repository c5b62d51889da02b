SELECT product_views, product_name, CAST(rank() OVER (ORDER BY product_views DESC) AS INT) AS rank
FROM (${views_per_product})
QUALIFY rank <= 5
