SELECT count(*) AS product_views, count(DISTINCT full_visitor_id) AS unique_visitors FROM lake_hits
