SELECT key AS json_key,
       CASE WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(type) END AS json_type,
       count(*) AS messages, min(msg_timestamp) AS first_seen, max(msg_timestamp) AS last_seen,
       key IN ('transactionid', 'accountid', 'transactionamount', 'transactiondate',
               'transactiontype', 'location', 'deviceid', 'ipaddress', 'merchantid',
               'accountbalance', 'previoustransactiondate', 'channel', 'customerage',
               'customeroccupation', 'transactionduration', 'loginattempts', 'firstname',
               'lastname', 'gender', 'picture') AS is_known
FROM {{message_members}}
GROUP BY ALL
