WITH people AS (
    SELECT product_sku,
        coalesce(list_distinct(list(full_visitor_id) FILTER (action_type = 2)), []) AS viewing,
        count(DISTINCT full_visitor_id) FILTER (action_type = 3) AS carters,
        coalesce(list_distinct(list(full_visitor_id) FILTER (action_type = 6)), []) AS buying
    FROM lake_hits WHERE product_sku IS NOT NULL GROUP BY product_sku
),
sales AS (
    SELECT product_sku, count(*) AS order_count, sum(quantity) AS quantity
    FROM (
        SELECT product_sku, max(product_quantity) AS quantity
        FROM lake_hits WHERE action_type = 6 AND transaction_id IS NOT NULL
        GROUP BY product_sku, transaction_id
    )
    GROUP BY product_sku
)
SELECT product_sku, len(viewing) AS viewers, carters, len(buying) AS buyers,
    len(list_intersect(viewing, buying)) / nullif(len(viewing), 0) AS conversion,
    coalesce(order_count, 0) AS orders, coalesce(quantity, 0) AS units
FROM people LEFT JOIN sales USING (product_sku)
