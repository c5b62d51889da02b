SELECT * FROM lake_hits ANTI JOIN erasure_requests USING (full_visitor_id)
