SELECT date_trunc('hour', hit_time) AS hour_start, channel_grouping, count(*) AS hits,
    count(*) FILTER (hit_type = 'PAGE') AS page_views, count(DISTINCT full_visitor_id) AS unique_visitors
FROM (${on_time_hits})
GROUP BY hour_start, channel_grouping
