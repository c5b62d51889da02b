SELECT msg_partition, msg_offset, <<{name} AS "{wire_name}">> FROM (${message_texts})
