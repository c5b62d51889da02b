WITH timely AS (${on_time_hits})
SELECT DISTINCT full_visitor_id, product_sku, added.hit_time AS added_at, bought.hit_time AS purchased_at,
    (epoch_us(bought.hit_time) - epoch_us(added.hit_time)) / 1e6 AS wait_seconds
FROM timely AS added JOIN timely AS bought USING (full_visitor_id, product_sku)
WHERE added.action_type = 3 AND bought.action_type = 6
    AND bought.hit_time BETWEEN added.hit_time AND added.hit_time + INTERVAL 1 HOUR
