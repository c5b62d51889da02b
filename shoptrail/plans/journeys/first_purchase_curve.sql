WITH visitors AS (
    SELECT any_value(channel_grouping ORDER BY hit_time, channel_grouping) AS first_channel,
        min(hit_time) AS first_seen, min(hit_time) FILTER (action_type = 6) AS first_bought
    FROM lake_hits
    WHERE full_visitor_id IS NOT NULL AND hit_time IS NOT NULL
    GROUP BY full_visitor_id
), waits AS (
    SELECT *, greatest(
        epoch_us(coalesce(first_bought, (SELECT max(loaded_at) FROM lake_hits))) - epoch_us(first_seen), 0
    ) // 86400000000 AS day_no
    FROM visitors
), days AS (
    SELECT DISTINCT first_channel, day_no,
        count(first_bought) OVER (PARTITION BY first_channel, day_no) AS buyers,
        count(*) OVER (PARTITION BY first_channel ORDER BY day_no DESC) AS waiting
    FROM waits
)
SELECT *,
    1 - product(1 - buyers / waiting) OVER (PARTITION BY first_channel ORDER BY day_no) AS bought_share
FROM days
WHERE buyers > 0
