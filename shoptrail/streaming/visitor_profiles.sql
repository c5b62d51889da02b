SELECT full_visitor_id, count(*) AS hits, count(DISTINCT visit_id) AS visits,
    count(DISTINCT transaction_id) FILTER (action_type = 6) AS orders,
    min(hit_time) AS first_seen, max(hit_time) AS last_seen,
    any_value(channel_grouping ORDER BY hit_time, channel_grouping) AS first_channel,
    any_value(country ORDER BY hit_time DESC, country) AS last_country
FROM lake_hits WHERE full_visitor_id IS NOT NULL AND hit_time IS NOT NULL
GROUP BY full_visitor_id
