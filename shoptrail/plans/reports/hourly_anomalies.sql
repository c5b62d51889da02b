WITH seen AS (
    SELECT date_trunc('hour', hit_time) AS seen_at, count(DISTINCT full_visitor_id) AS people
    FROM lake_hits WHERE hit_time IS NOT NULL AND full_visitor_id IS NOT NULL GROUP BY 1
),
baselines AS (
    SELECT seen_at + to_hours(168 * age) AS hour_start, median(people) AS baseline
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS age FROM seen)
    GROUP BY 1 HAVING count(*) >= 2
)
SELECT hour_start, coalesce(people, 0) AS visitors, baseline,
    CASE WHEN visitors >= 2 * baseline + 3 THEN 'spike'
        WHEN baseline >= 2 * visitors + 3 THEN 'drop' ELSE 'normal' END AS verdict
FROM baselines LEFT JOIN seen ON seen_at = hour_start
WHERE hour_start <= (SELECT max(seen_at) FROM seen)
