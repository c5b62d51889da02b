WITH winners AS (
    SELECT * REPLACE (CASE country WHEN 'Isareal' THEN 'Palestine' ELSE country END AS country)
    FROM (${message_hits}) WHERE has_content
    QUALIFY row_number() OVER (
        PARTITION BY full_visitor_id, visit_id, hit_time, product_sku
        ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC
    ) = 1
)
SELECT <<{name}>>, 'stored' AS origin FROM lake_hits AS kept ANTI JOIN winners AS sent ON ${same_hit_key}
UNION ALL
SELECT <<{name}>>, 'updated' FROM winners AS sent SEMI JOIN lake_hits AS kept ON ${same_hit_key}
UNION ALL
SELECT <<{name}>>, 'inserted' FROM winners AS sent ANTI JOIN lake_hits AS kept ON ${same_hit_key}
