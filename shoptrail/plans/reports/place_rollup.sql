SELECT CASE grouping(country, city) WHEN 0 THEN 'city' WHEN 1 THEN 'country' ELSE 'total' END AS grain,
    country, city, count(*) AS product_views, count(DISTINCT full_visitor_id) AS unique_visitors
FROM lake_hits
GROUP BY ROLLUP (country, city)
