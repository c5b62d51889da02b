SELECT CAST(loaded_at AS DATE) AS load_day,
    count(*) FILTER (delay IS NULL) AS no_time,
    count(*) FILTER (delay < 0) AS ahead,
    count(*) FILTER (delay >= 0 AND delay <= 3600e6) AS within_hour,
    count(*) FILTER (delay > 3600e6 AND delay <= 24 * 3600e6) AS within_day,
    count(*) FILTER (delay > 24 * 3600e6 AND delay <= 168 * 3600e6) AS within_week,
    count(*) FILTER (delay > 168 * 3600e6) AS older,
    max(delay) FILTER (delay >= 0) // 1000000 AS max_delay_seconds
FROM (SELECT loaded_at, epoch_us(loaded_at) - epoch_us(hit_time) AS delay FROM lake_hits)
GROUP BY load_day
