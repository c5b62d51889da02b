SELECT start_day, count(*) AS visits,
    count(*) FILTER (found < reported) AS short_visits,
    CAST(sum(greatest(reported - found, 0)) AS BIGINT) AS missing_pages,
    count(*) FILTER (found > reported) AS overfull_visits
FROM (
    SELECT CAST(min(hit_time) AS DATE) AS start_day, max(pageviews) AS reported,
        count(DISTINCT hit_time) FILTER (hit_type = 'PAGE') AS found
    FROM (${visit_hits})
    GROUP BY full_visitor_id, visit_id
)
WHERE reported IS NOT NULL
GROUP BY start_day
