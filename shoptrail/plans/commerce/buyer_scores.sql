WITH buyers AS (
    SELECT full_visitor_id, currency_code,
        CAST(max(max(order_day)) OVER () - max(order_day) AS INT) AS recency_days,
        count(*) AS orders, CAST(sum(amount) AS BIGINT) AS spend
    FROM (
        SELECT full_visitor_id, currency_code, CAST(min(hit_time) AS DATE) AS order_day,
            coalesce(floor(max(transaction_revenue)), 0) AS amount
        FROM lake_hits
        WHERE action_type = 6 AND full_visitor_id IS NOT NULL AND currency_code IS NOT NULL
            AND transaction_id IS NOT NULL AND hit_time IS NOT NULL
        GROUP BY full_visitor_id, currency_code, transaction_id
    )
    GROUP BY full_visitor_id, currency_code
)
SELECT *,
    CAST(1 + 5 * (rank() OVER (peers ORDER BY recency_days DESC) - 1) // count(*) OVER peers AS INT) AS recency_score,
    CAST(1 + 5 * (rank() OVER (peers ORDER BY orders) - 1) // count(*) OVER peers AS INT) AS frequency_score,
    CAST(1 + 5 * (rank() OVER (peers ORDER BY spend) - 1) // count(*) OVER peers AS INT) AS spend_score
FROM buyers
WINDOW peers AS (PARTITION BY currency_code)
