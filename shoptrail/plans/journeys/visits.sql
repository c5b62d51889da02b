-- Each visit with its start, first channel and greatest totals.
SELECT full_visitor_id, visit_id, min(hit_time) AS started_at,
    any_value(channel_grouping ORDER BY hit_time, channel_grouping) AS channel,
    max(time_on_site) AS seconds, max(pageviews) AS pages
FROM (${visit_hits})
GROUP BY full_visitor_id, visit_id
