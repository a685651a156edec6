SELECT record.* EXCLUDE (msg_timestamp, fault)
FROM {{sent_records}} AS record JOIN {{message_delivery_audit}} USING (msg_partition, msg_offset)
WHERE status = 'lost'
