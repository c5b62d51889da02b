SELECT views.product_name, product_views, unique_view_count,
    CAST(rank() OVER (ORDER BY product_views DESC) AS INT) AS views_rank,
    CAST(rank() OVER (ORDER BY unique_view_count DESC) AS INT) AS viewers_rank,
    sum(product_views) OVER (ORDER BY product_views DESC) / sum(product_views) OVER () AS cumulative_share
FROM (${views_per_product}) AS views
JOIN (${viewers_per_product}) AS viewers ON views.product_name IS NOT DISTINCT FROM viewers.product_name
