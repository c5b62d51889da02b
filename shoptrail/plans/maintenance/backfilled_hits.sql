WITH exported AS (
    SELECT * REPLACE (CASE country WHEN 'Isareal' THEN 'Palestine' ELSE country END AS country)
    FROM (${export_hits})
    QUALIFY row_number() OVER (
        PARTITION BY full_visitor_id, visit_id, hit_time, product_sku ORDER BY file_id, line_no
    ) = 1
)
SELECT <<{name}>>, 'stored' AS origin FROM lake_hits
UNION ALL
SELECT <<{name}>>, 'inserted' FROM exported AS sent ANTI JOIN lake_hits AS kept ON ${same_hit_key}
