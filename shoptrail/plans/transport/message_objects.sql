-- Every message, with its text in `object` if that is exactly one JSON object in UTF-8.
SELECT *, CASE WHEN json_valid(text) THEN CASE WHEN json_type(text) = 'OBJECT' THEN text END END AS object
FROM (SELECT *, try(decode(msg_value)) AS text FROM topic_messages)
