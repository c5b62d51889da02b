SELECT count(DISTINCT full_visitor_id) AS unique_visitors FROM lake_hits
