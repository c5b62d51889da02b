WITH starts AS (
    SELECT msg_partition, coalesce(
        max(msg_offset) FILTER (msg_time < TIMESTAMPTZ '2025-05-05 00:00:00+00') + 1, min(msg_offset)
    ) AS start_offset
    FROM topic_messages GROUP BY msg_partition
)
SELECT msg_partition, start_offset,
    count(*) FILTER (msg_offset >= start_offset) AS messages_read,
    count(*) FILTER (msg_offset >= start_offset AND has_content) AS hits_written,
    max(msg_offset) + 1 AS next_offset
FROM (${message_hits}) JOIN starts USING (msg_partition)
GROUP BY msg_partition, start_offset
