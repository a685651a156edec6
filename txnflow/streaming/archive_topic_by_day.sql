SELECT CAST(timezone('UTC', transactiondate) AS DATE) AS txn_day, count(*) AS messages,
       count(DISTINCT nullif(transactionid, '')) AS transactions,
       sum(transactionamount) AS amount_total, min(msg_timestamp) AS first_published,
       max(msg_timestamp) AS last_published
FROM {{decoded_records}}
GROUP BY txn_day
