SELECT msg_partition, lag(msg_offset) OVER log + 1 AS gap_start, msg_offset - 1 AS gap_end,
       gap_end - gap_start + 1 AS missing_offsets, lag(msg_timestamp) OVER log AS time_before,
       msg_timestamp AS time_after
FROM topic_messages
WINDOW log AS (PARTITION BY msg_partition ORDER BY msg_offset)
QUALIFY missing_offsets > 0
