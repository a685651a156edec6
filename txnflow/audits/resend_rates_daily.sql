WITH numbered AS (
    SELECT CAST(timezone('UTC', msg_timestamp) AS DATE) AS published_day,
           row_number() OVER (
               PARTITION BY transactionid ORDER BY msg_timestamp, msg_partition, msg_offset
           ) AS of_transaction,
           row_number() OVER (
               PARTITION BY transactionid, accountid, transactionamount, transactiondate,
                   transactiontype, location, deviceid, ipaddress, merchantid, accountbalance,
                   previoustransactiondate, channel, customerage, customeroccupation,
                   transactionduration, loginattempts
               ORDER BY msg_timestamp, msg_partition, msg_offset
           ) AS of_version
    FROM {{decoded_records}}
    WHERE transactionid <> ''
)
SELECT published_day, count(*) AS messages, count(*) FILTER (of_transaction = 1) AS new_transactions,
       count(*) FILTER (of_transaction > 1 AND of_version = 1) AS corrections,
       count(*) FILTER (of_version > 1) AS resends
FROM numbered
GROUP BY published_day
