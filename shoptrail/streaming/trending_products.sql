SELECT window_start, product_name, count(*) AS product_views,
    CAST(rank() OVER (PARTITION BY window_start ORDER BY count(*) DESC) AS INT) AS rank
FROM (
    SELECT time_bucket(INTERVAL 6 HOUR, hit_time) - to_hours(unnest([0, 6, 12, 18])) AS window_start, product_name
    FROM lake_hits WHERE hit_type = 'PAGE' AND hit_time IS NOT NULL AND product_name IS NOT NULL
)
GROUP BY window_start, product_name
QUALIFY rank <= 5
