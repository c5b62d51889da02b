WITH times AS (
    SELECT full_visitor_id, visit_id,
        min(hit_time) FILTER (action_type = 2) AS viewed_at,
        list(hit_time) FILTER (action_type = 3) AS carts,
        list(hit_time) FILTER (action_type = 5) AS checkouts,
        list(hit_time) FILTER (action_type = 6) AS purchases
    FROM (${visit_hits}) GROUP BY ALL
),
second_stage AS (SELECT *, list_min([t FOR t IN carts IF t >= viewed_at]) AS carted_at FROM times),
third_stage AS (SELECT *, list_min([t FOR t IN checkouts IF t >= carted_at]) AS checked_at FROM second_stage),
last_stage AS (SELECT *, list_min([t FOR t IN purchases IF t >= checked_at]) AS paid_at FROM third_stage)
SELECT channel AS channel_grouping, count(*) AS visits, count(viewed_at) AS viewed,
    count(carted_at) AS carted, count(checked_at) AS checked_out, count(paid_at) AS purchased,
    count(paid_at) / count(*) AS conversion
FROM last_stage JOIN (${visits}) USING (full_visitor_id, visit_id)
GROUP BY channel
