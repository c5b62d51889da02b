WITH counted AS (
    SELECT unnest([<<'{name}'>>]) AS field_name, unnest([<<count(DISTINCT [{name}])>>]) AS versions
    FROM lake_hits
    GROUP BY full_visitor_id, visit_id, hit_time, product_sku
)
SELECT field_name, count(*) FILTER (versions > 1) AS revised_hits
FROM (${field_names}) LEFT JOIN counted USING (field_name)
WHERE field_name NOT IN ('full_visitor_id', 'visit_id', 'hit_time', 'product_sku')
GROUP BY field_name
