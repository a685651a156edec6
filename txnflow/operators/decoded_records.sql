-- Each message with its 20 typed fields and its fault, if any.
SELECT msg_partition, msg_offset, message.msg_timestamp,
       max(text) FILTER (key = 'transactionid') AS transactionid,
       max(text) FILTER (key = 'accountid') AS accountid,
       max(number) FILTER (key = 'transactionamount') AS transactionamount,
       max(instant) FILTER (key = 'transactiondate') AS transactiondate,
       max(text) FILTER (key = 'transactiontype') AS transactiontype,
       max(text) FILTER (key = 'location') AS location,
       max(text) FILTER (key = 'deviceid') AS deviceid,
       max(text) FILTER (key = 'ipaddress') AS ipaddress,
       max(text) FILTER (key = 'merchantid') AS merchantid,
       max(number) FILTER (key = 'accountbalance') AS accountbalance,
       max(instant) FILTER (key = 'previoustransactiondate') AS previoustransactiondate,
       max(text) FILTER (key = 'channel') AS channel,
       max(whole) FILTER (key = 'customerage') AS customerage,
       max(text) FILTER (key = 'customeroccupation') AS customeroccupation,
       max(whole) FILTER (key = 'transactionduration') AS transactionduration,
       max(whole) FILTER (key = 'loginattempts') AS loginattempts,
       max(text) FILTER (key = 'firstname') AS firstname,
       max(text) FILTER (key = 'lastname') AS lastname,
       max(text) FILTER (key = 'gender') AS gender,
       max(text) FILTER (key = 'picture') AS picture,
       CASE WHEN count(doc) = 0 THEN 'not_object' WHEN bool_or(unreadable) THEN 'bad_field' END AS fault
FROM {{message_documents}} AS message
LEFT JOIN {{message_values}} USING (msg_partition, msg_offset)
GROUP BY ALL
