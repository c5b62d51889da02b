WITH hits AS (
    SELECT <<{name}>>, if(msg_time < TIMESTAMPTZ '2025-05-05 00:00:00+00', 1, 3) AS arrives
    FROM (${message_hits}) WHERE has_content
),
kept AS (
    SELECT 'plain' AS job, full_visitor_id, arrives FROM hits
    UNION ALL SELECT 'dedup', full_visitor_id, min(arrives) FROM hits GROUP BY <<{name}>>
),
runs AS (SELECT job, unnest([1, 2, 3]) AS run_no FROM (VALUES ('plain'), ('dedup')) AS jobs(job))
SELECT runs.job, run_no, count(arrives) AS table_rows, count(*) FILTER (arrives = run_no) AS rows_added,
    count(DISTINCT full_visitor_id) AS unique_visitors
FROM runs LEFT JOIN kept ON kept.job = runs.job AND arrives <= run_no
GROUP BY runs.job, run_no
