WITH seen AS (
    SELECT DISTINCT full_visitor_id, visit_date AS seen_on
    FROM lake_hits WHERE full_visitor_id IS NOT NULL AND visit_date IS NOT NULL
)
SELECT visit_date,
    count(DISTINCT full_visitor_id) FILTER (seen_on = visit_date) AS visitors_1d,
    count(DISTINCT full_visitor_id) FILTER (seen_on > visit_date - 7) AS visitors_7d,
    count(DISTINCT full_visitor_id) AS visitors_28d,
    visitors_1d / visitors_28d AS stickiness
FROM (SELECT DISTINCT seen_on AS visit_date FROM seen)
JOIN seen ON seen_on BETWEEN visit_date - 27 AND visit_date
GROUP BY visit_date
