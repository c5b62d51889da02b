SELECT DISTINCT full_visitor_id, product_name FROM lake_hits WHERE hit_type = 'PAGE'
