WITH pages AS (
    SELECT path, lag(path) OVER visit AS came_from, lead(path) OVER visit AS went_to
    FROM (
        SELECT DISTINCT full_visitor_id, visit_id, hit_time, page_path_level1 AS path
        FROM (${visit_hits}) WHERE hit_type = 'PAGE' AND page_path_level1 IS NOT NULL
    )
    WINDOW visit AS (PARTITION BY full_visitor_id, visit_id ORDER BY hit_time, path)
)
SELECT from_path, to_path, count(*) AS moves, count(*) / sum(count(*)) OVER (PARTITION BY from_path) AS share
FROM (
    SELECT came_from AS from_path, path AS to_path FROM pages
    UNION ALL SELECT path, NULL FROM pages WHERE went_to IS NULL
)
GROUP BY from_path, to_path
