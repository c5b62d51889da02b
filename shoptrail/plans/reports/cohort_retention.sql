WITH weeks AS (
    SELECT DISTINCT full_visitor_id, CAST(date_trunc('week', visit_date) AS DATE) AS seen_week
    FROM lake_hits WHERE full_visitor_id IS NOT NULL AND visit_date IS NOT NULL
),
cohorts AS (
    SELECT full_visitor_id, min(seen_week) AS cohort_week,
        count(*) OVER (PARTITION BY min(seen_week)) AS cohort_size
    FROM weeks GROUP BY full_visitor_id
)
SELECT cohort_week, CAST((seen_week - cohort_week) // 7 AS INT) AS week_no, count(*) AS active_visitors,
    cohort_size, count(*) / cohort_size AS retention
FROM weeks JOIN cohorts USING (full_visitor_id)
GROUP BY cohort_week, week_no, cohort_size
