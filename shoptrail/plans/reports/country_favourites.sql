SELECT country, product_name, count(*) AS unique_view_count,
    CAST(rank() OVER (PARTITION BY country ORDER BY count(*) DESC) AS INT) AS rank
FROM (
    SELECT DISTINCT country, product_name, full_visitor_id
    FROM lake_hits WHERE hit_type = 'PAGE' AND product_name IS NOT NULL
)
GROUP BY country, product_name
QUALIFY rank <= 5
