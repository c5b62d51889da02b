WITH orders AS (
    SELECT transaction_id, CAST(min(hit_time) AS DATE) AS order_day, min(currency_code) AS currency_code,
        coalesce(max(transaction_revenue), 0) AS amount
    FROM lake_hits WHERE action_type = 6 AND hit_time IS NOT NULL AND transaction_id IS NOT NULL
    GROUP BY transaction_id
),
refunded AS (
    SELECT transaction_id, sum(amount) AS refund
    FROM (
        SELECT transaction_id, max(product_refund_amount) AS amount
        FROM lake_hits WHERE action_type = 7 GROUP BY transaction_id, product_sku
    )
    GROUP BY transaction_id
)
SELECT order_day, currency_code, count(*) AS orders, sum(amount) AS revenue,
    coalesce(sum(refund), 0) AS refunds, sum(amount) / count(*) AS mean_order_value
FROM orders LEFT JOIN refunded USING (transaction_id)
GROUP BY order_day, currency_code
