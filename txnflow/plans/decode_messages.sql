SELECT * EXCLUDE (msg_timestamp, fault), fault IS NOT NULL AS is_corrupt
FROM {{decoded_records}}
