-- The top-level keys of each message, each with its last value as text and that value's type.
SELECT msg_partition, msg_offset, msg_timestamp, member.key, member.type, member.value ->> '$' AS text
FROM {{message_documents}} AS message, json_each(message.doc) AS member
QUALIFY row_number() OVER (
    PARTITION BY msg_partition, msg_offset, member.key ORDER BY member.id DESC) = 1
