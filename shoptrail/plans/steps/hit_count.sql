SELECT count(*) AS product_views FROM lake_hits
