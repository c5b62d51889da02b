SELECT full_visitor_id, visit_id, min(hit_time) AS started_at, max(hit_time) AS ended_at,
    count(*) AS hits, count(*) FILTER (hit_type = 'PAGE') AS page_views,
    count(DISTINCT product_sku) AS products,
    any_value(channel_grouping ORDER BY hit_time, channel_grouping) AS channel_grouping,
    any_value(page_path_level1 ORDER BY hit_time, page_path_level1) FILTER (hit_type = 'PAGE') AS landing_path,
    any_value(page_path_level1 ORDER BY hit_time DESC, page_path_level1) FILTER (hit_type = 'PAGE') AS exit_path,
    count(*) FILTER (action_type = 6) > 0 AS purchased
FROM (SELECT DISTINCT * EXCLUDE (loaded_at) FROM (${visit_hits}))
GROUP BY full_visitor_id, visit_id
