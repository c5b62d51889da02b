SELECT msg_partition, count(*) AS messages, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    count(*) FILTER (step > 1) AS gaps,
    max(msg_offset) - min(msg_offset) + 1 - count(*) AS missing_offsets,
    coalesce(max(step) - 1, 0) AS longest_gap,
    count(*) FILTER (goes_back) AS time_reversals
FROM (
    SELECT *, msg_offset - lag(msg_offset) OVER log AS step, msg_time < lag(msg_time) OVER log AS goes_back
    FROM topic_messages
    WINDOW log AS (PARTITION BY msg_partition ORDER BY msg_offset)
)
GROUP BY msg_partition
