SELECT * EXCLUDE (msg_partition, msg_offset, msg_timestamp, fault)
FROM {{sent_records}}
