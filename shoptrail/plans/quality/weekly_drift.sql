WITH shares AS (
    SELECT field_name, CAST(date_trunc('week', loaded_at) AS DATE) AS load_week, value,
        count(*) / sum(count(*)) OVER (PARTITION BY field_name, load_week) AS share
    FROM lake_hits UNPIVOT INCLUDE NULLS (
        value FOR field_name IN (
            channel_grouping, country, currency_code, hit_type, page_path_level1, product_category
        )
    )
    GROUP BY field_name, load_week, value
), compared AS (
    SELECT field_name, load_week, value, sum(now) AS now, sum(before) AS before
    FROM (
        SELECT field_name, load_week, value, share AS now, 0 AS before FROM shares
        UNION ALL
        SELECT field_name, load_week + 7, value, 0, share FROM shares
    )
    GROUP BY ALL
)
SELECT field_name, load_week,
    count(*) FILTER (before = 0) AS new_values, count(*) FILTER (now = 0) AS lost_values,
    first(value ORDER BY abs(now - before) DESC, value NULLS FIRST) AS top_mover,
    sum(abs(now - before)) / 2 AS drift
FROM compared
GROUP BY field_name, load_week
HAVING sum(now) > 0 AND sum(before) > 0
