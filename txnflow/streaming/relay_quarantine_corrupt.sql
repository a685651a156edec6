SELECT msg_partition, msg_offset, coalesce(fault, 'delivered') AS outcome,
       if(fault IS NULL, transactionid, NULL) AS transactionid,
       if(fault IS NULL, NULL, hex(msg_value)) AS raw_hex
FROM {{decoded_records}} JOIN topic_messages USING (msg_partition, msg_offset)
