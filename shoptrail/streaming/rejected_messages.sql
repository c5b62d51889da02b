SELECT msg_partition, msg_offset, msg_time,
    CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'no_value'
        WHEN object IS NULL THEN 'not_json_object' ELSE 'empty_hit' END AS reason,
    CAST(octet_length(msg_value) AS INT) AS value_bytes
FROM (${message_hits})
WHERE NOT has_content
