-- The hits that can be placed in a visit and in time.
SELECT * FROM lake_hits WHERE full_visitor_id IS NOT NULL AND visit_id IS NOT NULL AND hit_time IS NOT NULL
