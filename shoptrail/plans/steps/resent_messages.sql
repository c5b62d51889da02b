SELECT 'sessions' AS topic, CAST(NULL AS BLOB) AS msg_key, msg_value FROM topic_messages
