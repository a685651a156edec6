SELECT m.msg_partition, msg_offset, count(request_id) AS attempts, count(*) FILTER (ok) AS successes,
       min(sent_at) FILTER (ok) AS first_delivered_at,
       CASE WHEN attempts = 0 THEN 'pending' WHEN successes = 0 THEN 'lost'
            WHEN successes = 1 THEN 'once' ELSE 'repeated' END AS status
FROM topic_messages AS m
LEFT JOIN {{logged_requests}} AS r
    ON r.msg_partition = m.msg_partition AND msg_offset BETWEEN first_offset AND last_offset
GROUP BY m.msg_partition, msg_offset
