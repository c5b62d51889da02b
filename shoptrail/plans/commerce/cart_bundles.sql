-- Sets grow one SKU at a time, and only while they stay frequent.
WITH RECURSIVE items AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY full_visitor_id, visit_id) AS cart, product_sku
    FROM lake_hits
    WHERE action_type = 3 AND full_visitor_id IS NOT NULL AND visit_id IS NOT NULL AND product_sku IS NOT NULL
),
contained AS (
    SELECT cart, [product_sku] AS members FROM items
    UNION ALL
    SELECT unnest(carts), members
    FROM (
        SELECT list_append(members, product_sku) AS members, list(cart) AS carts
        FROM contained JOIN items USING (cart)
        WHERE product_sku > members[-1]
        GROUP BY 1
        HAVING count(*) >= 2 AND count(*) * 1000 >= (SELECT max(cart) FROM items)
    )
)
SELECT array_to_string(members, '|') AS skus, CAST(len(members) AS INT) AS set_size, count(*) AS carts,
    count(*) / (SELECT max(cart) FROM items) AS support
FROM contained WHERE len(members) > 1
GROUP BY members
