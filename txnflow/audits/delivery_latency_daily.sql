WITH waits AS (
    SELECT CAST(timezone('UTC', msg_timestamp) AS DATE) AS published_day,
           (epoch_us(first_delivered_at) - epoch_us(msg_timestamp)) // 1000000 AS seconds
    FROM topic_messages JOIN {{message_delivery_audit}} USING (msg_partition, msg_offset)
), days AS (
    SELECT published_day, count(*) AS messages, count(seconds) AS delivered,
           count(*) FILTER (seconds <= 3600) AS within_target,
           list(seconds ORDER BY seconds NULLS LAST) AS rising
    FROM waits
    GROUP BY published_day
)
SELECT * EXCLUDE (rising), rising[(50 * delivered + 99) // 100] AS p50_seconds,
       rising[(95 * delivered + 99) // 100] AS p95_seconds,
       rising[(99 * delivered + 99) // 100] AS p99_seconds
FROM days
