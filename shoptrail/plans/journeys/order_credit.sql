WITH orders AS (
    SELECT full_visitor_id, transaction_id, min(hit_time) AS ordered_at
    FROM (${visit_hits}) WHERE action_type = 6 AND transaction_id IS NOT NULL GROUP BY ALL
),
touches AS (
    SELECT channel, count(*) OVER one_order AS n,
        row_number() OVER (one_order ORDER BY started_at, visit_id) AS touch_no
    FROM orders JOIN (${visits}) USING (full_visitor_id)
    WHERE started_at BETWEEN ordered_at - INTERVAL 720 HOUR AND ordered_at
    WINDOW one_order AS (PARTITION BY full_visitor_id, transaction_id)
)
SELECT channel AS channel_grouping, count(*) FILTER (touch_no = 1) AS first_touch,
    count(*) FILTER (touch_no = n) AS last_touch, sum(1 / n) AS shared_credit
FROM touches
GROUP BY channel
