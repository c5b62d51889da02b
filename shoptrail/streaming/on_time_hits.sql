SELECT * FROM lake_hits WHERE hit_time BETWEEN loaded_at - INTERVAL 24 HOUR AND loaded_at
