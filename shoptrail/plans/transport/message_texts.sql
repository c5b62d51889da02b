-- Every message with the text of each hit field.
SELECT msg_partition, msg_offset, msg_time, msg_value, object,
    <<json_extract_string(object, '$.{wire_name}') AS {name}>>
FROM (${message_objects})
