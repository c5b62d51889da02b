SELECT channel AS channel_grouping, count(*) AS visits,
    count(*) FILTER (pages = 1) AS bounces,
    count(*) FILTER (pages = 1) / count(*) AS bounce_rate,
    avg(seconds / 60) AS mean_minutes,
    median(seconds / 60) AS median_minutes
FROM (${visits})
GROUP BY channel
