SELECT full_visitor_id, visit_id, count(*) AS hits,
    max(epoch_us(hit_time) - epoch_us(loaded_at)) // 3600000000 AS offset_hours,
    if(offset_hours > 0, 'ahead', 'behind') AS verdict
FROM (${visit_hits})
GROUP BY full_visitor_id, visit_id
HAVING offset_hours > 0 OR offset_hours <= -90 * 24
