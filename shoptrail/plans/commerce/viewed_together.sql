WITH views AS (
    SELECT full_visitor_id, visit_id, product_sku, count(*) OVER (PARTITION BY product_sku) AS visits
    FROM lake_hits
    WHERE action_type = 2 AND full_visitor_id IS NOT NULL AND visit_id IS NOT NULL AND product_sku IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT a.product_sku, b.product_sku AS other_sku,
    CAST(row_number() OVER (PARTITION BY a.product_sku ORDER BY count(*) DESC, b.product_sku) AS INT) AS place,
    count(*) AS shared_visits, count(*) / sqrt(a.visits * b.visits) AS similarity
FROM views AS a JOIN views AS b USING (full_visitor_id, visit_id)
WHERE a.product_sku <> b.product_sku
GROUP BY a.product_sku, b.product_sku, a.visits, b.visits
HAVING count(*) >= 2
QUALIFY place <= 5
