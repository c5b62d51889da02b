WITH days AS (
    SELECT product_sku, currency_code, CAST(hit_time AS DATE) AS seen_on, product_price
    FROM lake_hits
    WHERE product_sku IS NOT NULL AND currency_code IS NOT NULL AND hit_time IS NOT NULL AND product_price > 0
    GROUP BY 1, 2, 3, 4
    QUALIFY row_number() OVER (
        PARTITION BY product_sku, currency_code, seen_on ORDER BY count(*) DESC, product_price
    ) = 1
),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY product_sku, currency_code ORDER BY seen_on)
        - row_number() OVER (PARTITION BY product_sku, currency_code, product_price ORDER BY seen_on) AS run
    FROM days
)
SELECT product_sku, currency_code, min(seen_on) AS valid_from,
    lead(min(seen_on)) OVER (PARTITION BY product_sku, currency_code ORDER BY min(seen_on)) AS valid_to,
    product_price, count(*) AS days_seen
FROM runs
GROUP BY product_sku, currency_code, product_price, run
