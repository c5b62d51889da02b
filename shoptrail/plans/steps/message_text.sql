SELECT msg_partition, msg_offset, try(decode(msg_value)) AS text FROM topic_messages
