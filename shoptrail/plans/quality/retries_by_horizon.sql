WITH retries AS (
    SELECT epoch_us(msg_time) - epoch_us(min(msg_time) OVER copies) AS delay
    FROM topic_messages WHERE msg_value IS NOT NULL
    WINDOW copies AS (PARTITION BY msg_value ORDER BY msg_time)
    QUALIFY row_number() OVER copies > 1
)
SELECT horizon_seconds,
    (SELECT count(*) FROM retries WHERE delay <= horizon_seconds * 1000000) AS retries_within,
    (SELECT count(*) FROM retries WHERE delay > horizon_seconds * 1000000) AS retries_later
FROM (SELECT CAST(unnest([1, 60, 3600, 86400, 604800]) AS BIGINT) AS horizon_seconds)
