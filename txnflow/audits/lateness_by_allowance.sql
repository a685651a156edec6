WITH marked AS (
    SELECT msg_partition,
           max(epoch_us(transactiondate)) OVER (PARTITION BY msg_partition ORDER BY msg_offset)
               - epoch_us(transactiondate) AS micros_behind
    FROM {{decoded_records}}
    WHERE transactiondate IS NOT NULL
)
SELECT msg_partition, count(*) AS messages, allowance_seconds,
       count(*) FILTER (micros_behind / 1000000 > allowance_seconds) AS late_messages,
       late_messages / messages AS late_share
FROM (SELECT *, unnest([60, 600, 3600, 86400, 604800, 2592000]) AS allowance_seconds FROM marked)
GROUP BY msg_partition, allowance_seconds
