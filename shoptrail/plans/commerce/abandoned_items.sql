WITH hits AS (SELECT * FROM (${visit_hits}) WHERE product_sku IS NOT NULL),
items AS (
    SELECT full_visitor_id, visit_id, product_sku, max(hit_time) AS last_added_at
    FROM hits WHERE action_type = 3 GROUP BY ALL
)
SELECT *, last_added_at + INTERVAL 168 HOUR > (SELECT max(loaded_at) FROM lake_hits) AS still_open
FROM items
WHERE NOT EXISTS (
    SELECT 1 FROM hits
    WHERE hits.full_visitor_id = items.full_visitor_id AND hits.product_sku = items.product_sku
        AND hit_time >= last_added_at
        AND (action_type = 4 AND hits.visit_id = items.visit_id
            OR action_type = 6 AND hit_time <= last_added_at + INTERVAL 168 HOUR)
)
