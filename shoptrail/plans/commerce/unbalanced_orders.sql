WITH lines AS (
    SELECT transaction_id, min(currency_code) AS currency_code, max(product_revenue) AS amount,
        max(transaction_revenue) AS total
    FROM lake_hits
    WHERE action_type = 6 AND transaction_id IS NOT NULL
    GROUP BY transaction_id, product_sku
), orders AS (
    SELECT transaction_id, min(currency_code) AS currency_code, count(*) AS lines,
        count(*) FILTER (amount IS NULL) AS unpriced_lines, coalesce(max(total), 0) AS order_total,
        round(order_total - coalesce(sum(amount), 0)) AS surplus
    FROM lines
    GROUP BY transaction_id
)
FROM orders
QUALIFY surplus < 0 OR surplus > 0 AND count(*) OVER (PARTITION BY currency_code, surplus)
    < greatest(0.05::DOUBLE * count(*) OVER (PARTITION BY currency_code), 2)
