SELECT visit_date, channel_grouping, count(*) AS hits, count(*) FILTER (hit_type = 'PAGE') AS page_views,
    count(DISTINCT full_visitor_id) AS unique_visitors,
    CASE WHEN max(max(loaded_at)) OVER same_date < TIMESTAMPTZ '2025-04-14 00:00:00+00' THEN 'unchanged'
        WHEN min(min(loaded_at)) OVER same_date >= TIMESTAMPTZ '2025-04-14 00:00:00+00' THEN 'new'
        ELSE 'restated' END AS date_state
FROM lake_hits
GROUP BY visit_date, channel_grouping
WINDOW same_date AS (PARTITION BY visit_date)
