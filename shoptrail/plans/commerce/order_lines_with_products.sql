-- The order lines of one full load. The product key is left out: it depends on the order of loads.
WITH hits AS (
    SELECT * FROM lake_hits WHERE product_sku IS NOT NULL AND hit_time IS NOT NULL
), products AS (
    SELECT product_sku,
        any_value(product_name ORDER BY hit_time DESC, product_name) AS product_name,
        any_value(product_category ORDER BY hit_time DESC, product_category) AS product_category
    FROM hits GROUP BY ALL
), lines AS (
    SELECT transaction_id, product_sku, min(hit_time) AS ordered_at,
        any_value(full_visitor_id ORDER BY hit_time, full_visitor_id) AS full_visitor_id,
        any_value(currency_code ORDER BY hit_time, currency_code) AS currency_code,
        max(product_quantity) AS units, max(product_revenue) AS revenue
    FROM hits WHERE action_type = 6 AND transaction_id IS NOT NULL GROUP BY ALL
), refunds AS (
    SELECT transaction_id, product_sku, max(product_refund_amount) AS refund
    FROM hits WHERE action_type = 7 GROUP BY ALL
)
SELECT * REPLACE (coalesce(refund, 0) AS refund)
FROM lines JOIN products USING (product_sku) LEFT JOIN refunds USING (transaction_id, product_sku)
