SELECT full_visitor_id, date_trunc('minute', hit_time) AS minute_start,
    count(DISTINCT hit_time) AS clicks
FROM (${on_time_hits})
WHERE full_visitor_id IS NOT NULL
GROUP BY full_visitor_id, minute_start
HAVING clicks >= 20
