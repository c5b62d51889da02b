WITH steps AS (
    SELECT DISTINCT full_visitor_id, visit_id, action_step
    FROM (${visit_hits})
    WHERE action_type = 5 AND action_step IS NOT NULL
), outcomes AS (
    SELECT full_visitor_id, visit_id, max(action_step) FILTER (action_type = 5) AS last_step,
        count(*) FILTER (action_type = 6) > 0 AS bought
    FROM (${visit_hits})
    GROUP BY full_visitor_id, visit_id
)
SELECT action_step, count(*) AS visits, count(*) FILTER (bought) AS buying_visits,
    count(*) FILTER (action_step = last_step AND NOT bought) AS lost_visits,
    lost_visits / visits AS loss_rate
FROM steps JOIN outcomes USING (full_visitor_id, visit_id)
GROUP BY action_step
