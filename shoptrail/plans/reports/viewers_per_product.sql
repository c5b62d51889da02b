SELECT product_name, count(*) AS unique_view_count FROM (${viewer_product_pairs}) GROUP BY 1
