-- Each message's text if it is one JSON object, with U+FFFD for invalid bytes; otherwise null.
SELECT msg_partition, msg_offset, msg_timestamp,
       CASE WHEN json_valid(text) THEN CASE WHEN json_type(text) = 'OBJECT' THEN text END END AS doc
FROM (
    SELECT *, coalesce(try(decode(msg_value)), array_to_string(list_transform(
        regexp_extract_all(
            hex(msg_value), '[CD].(?:[89AB].)?|E.(?:[89AB].){0,2}|F.(?:[89AB].){0,3}|..'),
        lambda bytes: coalesce(try(decode(unhex(bytes))), chr(65533))), '')) AS text
    FROM topic_messages
)
