SELECT review_id, msg_partition, msg_offset, transactionid, accountid, transactionamount, is_fraud,
       (epoch_us(reviewed_at) - epoch_us(msg_timestamp)) // 1000000 AS wait_seconds
FROM {{decoded_records}} JOIN (SELECT DISTINCT * FROM fraud_reviews) USING (transactionid)
WHERE transactionid <> '' AND is_fraud IS NOT NULL
  AND reviewed_at BETWEEN msg_timestamp AND msg_timestamp + INTERVAL 168 HOUR
