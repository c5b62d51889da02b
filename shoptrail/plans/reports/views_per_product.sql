SELECT product_name, count(*) AS product_views FROM lake_hits WHERE hit_type = 'PAGE' GROUP BY 1
