WITH minutes AS (
    SELECT full_visitor_id, count(DISTINCT hit_time) AS clicks, count(*) AS hit_count
    FROM lake_hits WHERE full_visitor_id IS NOT NULL
    GROUP BY full_visitor_id, date_trunc('minute', hit_time)
)
SELECT full_visitor_id, max(clicks) AS peak_per_minute, count(*) FILTER (clicks >= 20) AS busy_minutes,
    CAST(sum(hit_count) AS BIGINT) AS hits,
    sum(hit_count) / (SELECT count(*) FROM lake_hits) AS hit_share
FROM minutes
GROUP BY full_visitor_id
HAVING max(clicks) >= 20
