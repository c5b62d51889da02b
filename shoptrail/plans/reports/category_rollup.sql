WITH views AS (
    SELECT full_visitor_id, product_sku,
        [piece FOR piece IN string_split(product_category, '/') IF piece <> ''] AS pieces
    FROM lake_hits WHERE hit_type = 'PAGE'
)
SELECT array_to_string(pieces[:depth], '/') AS category_path, CAST(depth AS INT) AS depth,
    count(*) AS product_views,
    count(DISTINCT full_visitor_id) AS unique_visitors,
    count(DISTINCT product_sku) AS products
FROM (SELECT *, generate_subscripts(pieces, 1) AS depth FROM views)
GROUP BY ALL
