WITH RECURSIVE stops AS (
    SELECT DISTINCT full_visitor_id, visit_id, hit_time, page_path_level1 AS path
    FROM lake_hits
    WHERE hit_type = 'PAGE' AND full_visitor_id IS NOT NULL AND visit_id IS NOT NULL
        AND hit_time IS NOT NULL AND page_path_level1 IS NOT NULL
), routes AS (
    SELECT dense_rank() OVER (ORDER BY full_visitor_id, visit_id) AS visit, path,
        row_number() OVER route AS step
    FROM stops
    WINDOW route AS (PARTITION BY full_visitor_id, visit_id ORDER BY hit_time, path)
    QUALIFY path IS DISTINCT FROM lag(path) OVER route
), total AS (
    SELECT count(DISTINCT visit) AS n FROM routes
), matches AS (
    SELECT visit, [path] AS sections, min(step) AS last_step FROM routes GROUP BY ALL
    UNION ALL
    SELECT * FROM (
        SELECT visit, list_append(sections, path) AS longer, min(step)
        FROM matches JOIN routes USING (visit)
        WHERE step > last_step
        GROUP BY ALL
    )
    QUALIFY count(*) OVER (PARTITION BY longer) >= (SELECT greatest(10, n / 200) FROM total)
)
SELECT array_to_string(sections, '|') AS paths, CAST(len(sections) AS INT) AS path_count,
    count(*) AS visits, count(*) / (SELECT n FROM total) AS support
FROM matches
WHERE len(sections) > 1
GROUP BY sections
