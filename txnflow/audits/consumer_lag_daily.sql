WITH messages AS (
    SELECT *, CAST(timezone('UTC', msg_timestamp) AS DATE) AS published_day FROM topic_messages
), days AS (
    SELECT *, (SELECT max(last_offset) FROM delivery_log AS r
               WHERE r.msg_partition = d.msg_partition AND http_status < 400
                 AND CAST(timezone('UTC', sent_at) AS DATE) <= lag_day) AS sent_offset
    FROM (SELECT DISTINCT msg_partition, published_day AS lag_day FROM messages) AS d
)
SELECT msg_partition, lag_day, max(msg_offset) AS end_offset, sent_offset,
       count(*) FILTER (sent_offset IS NULL OR msg_offset > sent_offset) AS lag_messages,
       min(msg_timestamp) FILTER (sent_offset IS NULL OR msg_offset > sent_offset) AS oldest_waiting
FROM days JOIN messages USING (msg_partition)
WHERE published_day <= lag_day
GROUP BY ALL
