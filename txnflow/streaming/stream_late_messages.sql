SELECT msg_partition, msg_offset, transactionid, transactiondate,
       max(transactiondate) OVER (PARTITION BY msg_partition ORDER BY msg_offset
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_mark,
       (epoch_us(high_mark) - epoch_us(transactiondate)) // 1000000 AS seconds_behind
FROM {{decoded_records}}
WHERE transactiondate IS NOT NULL
QUALIFY transactiondate < high_mark - INTERVAL 1 HOUR
