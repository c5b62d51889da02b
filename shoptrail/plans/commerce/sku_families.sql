WITH RECURSIVE namings AS (
    SELECT product_sku, product_name, count(*) FILTER (hit_type = 'PAGE') AS page_views
    FROM lake_hits WHERE product_sku NOT IN ('', 'None') AND product_name NOT IN ('', 'None')
    GROUP BY ALL
),
reachable AS (
    SELECT product_sku, product_sku AS kin FROM namings
    UNION
    SELECT reachable.product_sku, b.product_sku
    FROM reachable
    JOIN namings AS a ON a.product_sku = kin
    JOIN namings AS b ON b.product_name = a.product_name
)
SELECT product_sku, family_sku, count(*) OVER family AS family_skus,
    CAST(sum(page_views) OVER family AS BIGINT) AS family_views
FROM (SELECT product_sku, min(kin) AS family_sku FROM reachable GROUP BY 1)
JOIN (SELECT product_sku, sum(page_views) AS page_views FROM namings GROUP BY 1) USING (product_sku)
WINDOW family AS (PARTITION BY family_sku)
