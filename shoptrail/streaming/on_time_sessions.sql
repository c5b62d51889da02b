WITH timely AS (${on_time_hits})
SELECT full_visitor_id, min(hit_time) AS started_at, max(hit_time) AS ended_at, count(*) AS hits,
    count(*) FILTER (action_type = 6) > 0 AS purchased
FROM (WITH lake_hits AS (FROM timely) SELECT * FROM (${hits_in_sessions}))
GROUP BY full_visitor_id, session_no
