SELECT * FROM lake_hits WHERE hit_type = 'PAGE'
