WITH known AS (SELECT unnest([<<'{wire_name}'>>]) AS wire_name)
SELECT json_key, count(*) AS messages, min(msg_time) AS first_seen, max(msg_time) AS last_seen,
    wire_name AS resembles
FROM (SELECT unnest(list_distinct(json_keys(object))) AS json_key, msg_time FROM (${message_objects}))
LEFT JOIN known ON lower(wire_name) = lower(json_key) AND strlen(wire_name) = strlen(json_key)
WHERE json_key NOT IN (SELECT wire_name FROM known)
GROUP BY json_key, wire_name
