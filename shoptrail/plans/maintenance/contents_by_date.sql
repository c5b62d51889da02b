-- The number of files is left out: it depends on the target size.
SELECT visit_date, count(*) AS hits, count(DISTINCT (<<{name}>>)) AS distinct_hits,
    count(DISTINCT full_visitor_id) AS unique_visitors,
    min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM lake_hits
GROUP BY visit_date
