SELECT full_visitor_id, session_no, min(hit_time) AS started_at, max(hit_time) AS ended_at,
    count(*) AS hits, count(*) FILTER (hit_type = 'PAGE') AS page_views
FROM (${hits_in_sessions})
GROUP BY full_visitor_id, session_no
