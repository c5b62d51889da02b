WITH sent AS (SELECT full_visitor_id, visit_id, hit_time, product_sku FROM (${message_hits})),
kept AS (SELECT full_visitor_id, visit_id, hit_time, product_sku FROM (${hits_without_blanks}))
SELECT CAST(hit_time AS DATE) AS hit_day,
    count(*) FILTER (side = 'both') AS in_both,
    count(*) FILTER (side = 'topic') AS topic_only,
    count(*) FILTER (side = 'lake') AS lake_only
FROM (
    SELECT hit_time, 'both' AS side FROM (FROM sent INTERSECT FROM kept)
    UNION ALL SELECT hit_time, 'topic' FROM (FROM sent EXCEPT FROM kept)
    UNION ALL SELECT hit_time, 'lake' FROM (FROM kept EXCEPT FROM sent)
)
WHERE hit_time IS NOT NULL
GROUP BY hit_day
