WITH totals AS (${traffic_totals})
SELECT 'totals' AS report, 'product_views' AS item, product_views AS amount, CAST(NULL AS INT) AS place
FROM totals
UNION ALL
SELECT 'totals', 'unique_visitors', unique_visitors, NULL FROM totals
UNION ALL
SELECT 'channels', channel_grouping, unique_visitors,
    CAST(row_number() OVER (ORDER BY channel_grouping DESC NULLS LAST) AS INT)
FROM (${visitors_per_channel})
UNION ALL
SELECT 'top_views', product_name, product_views, rank FROM (${top_products_by_views})
UNION ALL
SELECT 'top_viewers', product_name, unique_view_count,
    CAST(row_number() OVER (ORDER BY unique_view_count DESC, product_name NULLS LAST) AS INT)
FROM (${top_products_by_viewers})
