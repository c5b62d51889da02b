SELECT msg_partition, msg_offset, <<{name}>> FROM (${message_hits})
