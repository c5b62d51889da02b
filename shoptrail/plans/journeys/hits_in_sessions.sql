-- Each timed hit of a known visitor with the number of its session.
SELECT *, CAST(sum(opens) OVER (PARTITION BY full_visitor_id ORDER BY hit_time) AS INT) AS session_no
FROM (
    SELECT *, if(hit_time <= lag(hit_time) OVER own_hits + INTERVAL 30 MINUTE, 0, 1) AS opens
    FROM lake_hits WHERE full_visitor_id IS NOT NULL AND hit_time IS NOT NULL
    WINDOW own_hits AS (PARTITION BY full_visitor_id ORDER BY hit_time)
)
