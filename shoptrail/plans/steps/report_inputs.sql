SELECT full_visitor_id, channel_grouping, hit_type, product_name FROM lake_hits
